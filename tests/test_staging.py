"""Check that shuffle file cleanup restores the caller's session configuration."""

from contextlib import ExitStack

from creatorloom.operators.staging import freeing_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(freeing_shuffles(spark))
        second.enter_context(freeing_shuffles(spark))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
