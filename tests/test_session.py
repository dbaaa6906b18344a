"""The shared working folder comes from the session's checkpoint setting."""

from __future__ import annotations

from verdant.session import checkpoint_root, run_folder


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()


def test_run_folders_are_new_each_time(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark)) and "job-" in a
