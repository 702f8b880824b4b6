"""Session settings: adaptive execution on, and the cluster's checkpoint folder respected."""

from mercurio.session import ADAPTIVE_SETTINGS, checkpoint_root, ensure_checkpoint_dir, tune


def test_adaptive_settings_applied(spark):
    tune(spark)
    for key, value in ADAPTIVE_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_cluster_checkpoint_folder_is_kept(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    assert before
    configured = spark.conf.get("spark.checkpoint.dir", None)
    ensure_checkpoint_dir(spark, str(tmp_path / "fallback"))
    after = spark.sparkContext.getCheckpointDir()
    assert after == before and checkpoint_root(spark) == before
    if configured:
        assert configured.rstrip("/").split(":")[-1] in after
    assert not (tmp_path / "fallback").exists()
