"""Report resource usage per collector stage from the JSON logs under ``iterations/``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.schemas import INT, LONG, DOUBLE, STRING, TIMESTAMP_NTZ, build_schema
from candlemill.session import create_empty_df
from candlemill.sources.files import Folder
from candlemill.sources.store import Store

STAGE_USAGE_SCHEMA = build_schema(
    run_time=TIMESTAMP_NTZ,
    iteration=INT,
    stage=STRING,
    written=LONG,
    failed=LONG,
    rows_read=LONG,
    bytes_read=LONG,
    peak_mib=DOUBLE,
    driver_mib=DOUBLE,
    seconds=DOUBLE,
)

_OUTCOME_SCHEMA = "written long, failed long, driver_mib double, seconds double"
_TASK_METRICS_TYPE = (
    "map<string, struct<rows_read: long, bytes_read: long, peak_mib: double>>"
)


def stage_usage(store: Store) -> DataFrame:
    """Return one row per stage of each completed iteration. Iterations are numbered from 1 within each ``run_time``.

    Each row has the written and failed candle counts, task input metrics, peak concurrent task memory and peak driver
    heap usage. If reads grow while batch sizes don't, the store needs compaction.
    """
    if not Folder(store.spark, store.path).exists("iterations"):
        return create_empty_df(store.spark, STAGE_USAGE_SCHEMA)
    files = store.spark.read.text(
        f"{store.path}/iterations", pathGlobFilter="*.json", recursiveFileLookup=True
    )
    logs = files.selectExpr(
        "to_timestamp_ntz(split_part(_metadata.file_path, '/', -3), 'yyyyMMdd-HHmmss') AS run_time",
        "int(split_part(_metadata.file_path, '/', -2)) AS iteration",
        "split_part(_metadata.file_name, '.', 1) AS step",
        "value",
    )
    key = ["run_time", "iteration"]
    outcomes = logs.selectExpr(
        *key, "step AS stage", f"from_json(value, '{_OUTCOME_SCHEMA}') AS outcome"
    )
    task_metrics = logs.filter("step = 'usage'").selectExpr(
        *key, f"explode(from_json(value, '{_TASK_METRICS_TYPE}')) AS (stage, tasks)"
    )
    return (
        outcomes.join(task_metrics, [*key, "stage"])
        .select(*key, "stage", "outcome.*", "tasks.*")
        .select(*STAGE_USAGE_SCHEMA.names)
    )
