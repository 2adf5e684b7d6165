"""Sleep and activity analytics for tracked animals, on Apache Spark."""

__version__ = "0.3.0"
