"""Session helpers: job settings and scratch folders under the checkpoint folder."""

from tickwright.session import JOB_SETTINGS, apply_job_settings, checkpoint_root, scratch_path


def test_scratch_paths_are_new_and_under_checkpoint(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b
    assert a.startswith(root.rstrip("/") + "/tickwright/job-")


def test_job_settings(spark):
    apply_job_settings(spark)
    for key, value in JOB_SETTINGS.items():
        assert spark.conf.get(key) == value
