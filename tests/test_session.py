from threading import Event
from types import SimpleNamespace

import pytest

from candlemill.session import cached, materialize, get_shared_dir, run_concurrently
from candlemill.sources.database import Database
from tests.support import executed_plan


def fake_cluster_session(checkpoint_dir):
    """Return a stub cluster session with an optional shared checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_session_never_falls_back_to_local_resources():
    assert get_shared_dir(fake_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(fake_cluster_session(None))
    with pytest.raises(ValueError, match="pass a connection"), Database.in_process(
        fake_cluster_session("hdfs:///shared")
    ):
        pass


def test_materialized_df_reads_only_from_shared_dir(spark):
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert df.inputFiles() and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_cached_df_is_unpersisted_on_failure(spark):
    with pytest.raises(InterruptedError), cached(spark.range(5), measure=True) as df:
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useMemory


def test_run_concurrently_waits_for_all_actions_on_failure(spark):
    failed, results = Event(), []

    def fail():
        failed.set()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(
            spark,
            fail,
            lambda: failed.wait(30) and results.append(spark.range(3).count()),
        )
    assert results == [3]


def test_concurrent_action_reuses_its_cached_df(spark, configure):
    configure("spark.sql.variant.allowDuplicateKeys", "true")

    def get_cached_plan() -> str:
        with cached(
            spark.range(2).selectExpr("try_parse_json(string(id)) AS parsed")
        ) as df:
            return executed_plan(df.selectExpr("to_json(parsed)"))

    with cached(spark.range(1)):
        assert "InMemoryTableScan" in run_concurrently(spark, get_cached_plan)[0]
