"""Task resource metrics for groups of jobs, collected from a dedicated Spark event log.

This requires neither the Spark UI nor event logging in the session config, and it works on any cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from candlemill.session import is_local
from candlemill.sources.files import Folder

_MIB = 2**20
# Jobs are tagged with a dedicated local property, so that the caller's job group is unchanged. A log captures every job
# that runs while it is open, so the value names the one log that should count the job, followed by the group name.
_GROUP_PROPERTY = "candlemill.group"
# Events that contain full query plans are excluded because they would dominate the log size.
_PLAN_EVENTS = (
    "SQLExecutionStart",
    "SQLAdaptiveExecutionUpdate",
    "SQLAdaptiveSQLMetricUpdates",
)
_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        [
            "SparkListenerJobStart",
            *(
                f"org.apache.spark.sql.execution.ui.SparkListener{name}"
                for name in _PLAN_EVENTS
            ),
        ]
    ),
}
_EVENT_SCHEMA = f"""
    `Stage ID` int,
    `Stage Info` struct<`Stage ID`: int>,
    Properties struct<`{_GROUP_PROPERTY}`: string>,
    `Task Info` struct<`Launch Time`: long, `Finish Time`: long>,
    `Task Metrics` struct<
        `Peak On Heap Execution Memory`: long,
        `Peak Off Heap Execution Memory`: long,
        `Input Metrics`: struct<`Records Read`: long, `Bytes Read`: long>>
"""


@dataclass(frozen=True)
class ResourceUsage:
    """Aggregated task metrics. ``peak_mib`` is the peak execution memory of concurrent tasks across all executors."""

    peak_mib: float = 0.0
    rows_read: int = 0
    bytes_read: int = 0


@dataclass(frozen=True)
class TaskLog:
    """The event logs in one folder, which may come from several applications."""

    spark: SparkSession
    path: str

    @contextmanager
    def group(self, name: str) -> Iterator[None]:
        """Record the jobs run during the block by this thread and by threads that inherit its local properties."""
        sc = self.spark.sparkContext
        folder = Folder(self.spark, self.path)
        jvm = sc._jvm
        scala_sc = sc._jsc.sc()
        log_name = uuid.uuid4().hex
        folder.make_folder(".")
        conf = scala_sc.getConf()
        for key, value in _LOG_SETTINGS.items():
            conf.set(key, value)
        log_dir_uri = jvm.org.apache.hadoop.fs.Path(folder.path).toUri()
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name, attempt_id, log_dir_uri, conf, scala_sc.hadoopConfiguration()
        )
        listener.start()
        scala_sc.addSparkListener(listener)
        previous_group = sc.getLocalProperty(_GROUP_PROPERTY)
        sc.setLocalProperty(_GROUP_PROPERTY, f"{log_name} {name}")
        try:
            yield
        finally:
            sc.setLocalProperty(_GROUP_PROPERTY, previous_group)
            try:
                scala_sc.listenerBus().waitUntilEmpty(600_000)
            finally:
                scala_sc.removeSparkListener(listener)
                listener.stop()

    def usage(self) -> dict[str, ResourceUsage]:
        """Return the resource usage of each recorded group that ran at least one task."""
        # A single thread wrote these events, so a single task can aggregate them, which avoids a shuffle.
        events_df = (
            self.spark.read.json(self.path, _EVENT_SCHEMA)
            .select("*", "_metadata.file_name")
            .coalesce(1)
        )
        stage_key = "file_name, coalesce(`Stage ID`, `Stage Info`.`Stage ID`)"
        tasks_df = (
            events_df.withColumn(
                "owner", F.split(f"Properties.`{_GROUP_PROPERTY}`", " ", 2)
            )
            .selectExpr(
                f"max(IF(startswith(file_name, owner[0]), owner[1], NULL)) OVER (PARTITION BY {stage_key}) AS name",
                "`Task Info`.*",
                "`Task Metrics`.`Peak On Heap Execution Memory` + `Task Metrics`.`Peak Off Heap Execution Memory` AS memory",
                "`Task Metrics`.`Input Metrics`.*",
            )
            .dropna()
        )
        deltas_df = tasks_df.selectExpr(
            "name",
            "stack(2, `Launch Time`, memory, `Records Read`, `Bytes Read`,"
            " greatest(`Finish Time`, `Launch Time` + 1), -memory, 0L, 0L) AS (time, step, rows, bytes)",
        )
        cumulative_df = deltas_df.withColumn(
            "held", F.sum("step").over(Window.partitionBy("name").orderBy("time"))
        )
        totals_df = cumulative_df.groupBy("name").agg(
            F.max("held") / _MIB, F.sum("rows"), F.sum("bytes")
        )
        return {name: ResourceUsage(*metrics) for name, *metrics in totals_df.collect()}


class DriverHeapMonitor:
    """Tracks peak driver heap usage from the time it is created.

    In local mode, tasks share the driver's heap, so it reports zero to avoid double counting.
    """

    def __init__(self, spark: SparkSession):
        management = spark.sparkContext._jvm.java.lang.management
        pools = (
            []
            if is_local(spark)
            else management.ManagementFactory.getMemoryPoolMXBeans()
        )
        self._pools = [pool for pool in pools if pool.getType().name() == "HEAP"]
        for pool in self._pools:
            pool.resetPeakUsage()

    @property
    def peak_mib(self) -> float:
        return sum(pool.getPeakUsage().getUsed() for pool in self._pools) / _MIB
