from viewtrail.llm import common


def test_checkpoint_enables_shuffle_cleanup_without_changing_session_conf(
    spark, monkeypatch
):
    def get_cleanup_settings(df) -> tuple[str, str]:
        mode = df._jdf.queryExecution().shuffleCleanupMode().toString()
        return mode, spark.conf.get(common.SHUFFLE_CLEANUP)

    monkeypatch.setattr(common, "materialize", get_cleanup_settings)
    assert common.checkpoint_and_cleanup(spark.range(1)) == (
        "RemoveShuffleFiles",
        "false",
    )
