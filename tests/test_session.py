"""Where jobs keep checkpoints and stores."""

from __future__ import annotations

from lakeline.session import RECOMMENDED_CONF, new_job_dir, shared_root


def test_shared_root_follows_the_session_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    assert root == (configured or current).rstrip("/")


def test_each_run_gets_a_fresh_job_folder(spark):
    first, second = new_job_dir(spark, "job"), new_job_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_root(spark)) and second.startswith(shared_root(spark))


def test_recommended_settings_keep_the_web_ui_off_and_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
