from pyspark.sql import functions as F

from candlemill.session import run_concurrently
from candlemill.sources import task_log
from candlemill.sources.task_log import DriverHeapMonitor, TaskLog


def test_usage_is_reported_per_group_and_excludes_ungrouped_jobs(spark, tmp_path):
    def run_sort(num_rows: int) -> None:
        sorted_df = spark.range(num_rows, numPartitions=2).sortWithinPartitions(
            F.hash("id")
        )
        sorted_df.write.format("noop").mode("append").save()

    log = TaskLog(spark, str(tmp_path / "a b"))
    with log.group("large"):
        run_concurrently(spark, lambda: run_sort(6_000_000))
    with log.group("small"):
        spark.range(10).collect()
    run_sort(100)
    usage = log.usage()
    assert {name: metrics.rows_read for name, metrics in usage.items()} == {
        "large": 6_000_000,
        "small": 10,
    }
    assert usage["large"].peak_mib > 100 > 10 > usage["small"].peak_mib


def test_driver_heap_is_reported_only_outside_local_mode(spark, monkeypatch):
    assert DriverHeapMonitor(spark).peak_mib == 0
    monkeypatch.setattr(task_log, "is_local", lambda _: False)
    assert DriverHeapMonitor(spark).peak_mib > 1


def test_nested_groups_do_not_double_count_tasks(spark, tmp_path):
    log = TaskLog(spark, str(tmp_path))
    with log.group("outer work"):
        spark.range(5).collect()
        with log.group("inner work"):
            spark.range(70).collect()
    assert {name: usage.rows_read for name, usage in log.usage().items()} == {
        "outer work": 5,
        "inner work": 70,
    }
