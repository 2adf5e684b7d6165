"""Entry point for ``python -m statecourse`` and ``spark-submit``."""

from statecourse.cli import main

if __name__ == "__main__":
    main()
