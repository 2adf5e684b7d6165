"""Fault injection for testing recovery from failures around a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from statecourse.sources.store import Store


@contextmanager
def stopped_at_commit(table_name: str, committed: bool = False):
    """Inject and expect a failure once the table's files are written: before the commit, or after if ``committed``."""
    original_commit = Store._commit

    def failing_commit(store, *args):
        should_fail = store.path.endswith(table_name)
        if committed or not should_fail:
            original_commit(store, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Store, "_commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
