"""Jobs write under the shared folder the session names, in a fresh folder per run."""

from __future__ import annotations

from shoplens.session import new_run_dir, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert folder == named.rstrip("/")


def test_run_folders_are_fresh(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(shared_dir(spark) + "/shoplens/job/")
