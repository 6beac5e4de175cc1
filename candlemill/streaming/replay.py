"""Replay stored tables through a streaming job, to backfill its output or test it before going live."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.times import timestamp_lit
from candlemill.session import WRITE_OPTIONS, new_scratch_path
from candlemill.sources.dataset import Dataset, read_file_stream
from candlemill.sources.files import Folder
from candlemill.streaming.sinks import run_available_now


class BatchFeeder:
    """Stages table rows unchanged and moves them into a dataset directory one batch at a time."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self._tables: list[str] = []
        self.landed = Dataset(spark, f"{self._folder.path}/landed")

    def hold(self, table: str, df: DataFrame, batch_index: Column) -> None:
        """Stage the rows, partitioned by ``batch_index``, until ``land`` releases their batch."""
        writer = df.withColumn("delivery", batch_index).write.options(**WRITE_OPTIONS)
        writer.parquet(f"{self._folder.path}/held/{table}", partitionBy="delivery")
        self._folder.make_folder(f"landed/{table}.parquet")
        self._tables.append(table)

    def land(self, batch_index: int) -> None:
        for table in self._tables:
            if self._folder.exists(
                staged_path := f"held/{table}/delivery={batch_index}"
            ):
                self._folder.move(staged_path, f"landed/{table}.parquet/{batch_index}")


def count_cutoffs_before(time_col: str, cutoffs: Iterable[datetime]) -> Column:
    """Count the cutoffs that are strictly earlier than each row's ``time_col``."""
    return sum(
        ((F.col(time_col) > timestamp_lit(cutoff)).cast("int") for cutoff in cutoffs),
        F.lit(0),
    )


class Replay:
    """Replays all table rows unchanged in several batches, restarting the job for each batch."""

    def __init__(self, spark: SparkSession, num_batches: int = 3):
        if num_batches < 2:
            raise ValueError("a replay needs at least two deliveries")
        self._spark = spark
        self._deliveries = num_batches
        self._held = BatchFeeder(spark)
        self._streams = 0
        self._cuts: list[datetime] = []

    def in_order(self, df: DataFrame, time_col: str) -> DataFrame:
        """Stream the rows in batches ordered by ``time_col``. Subsequent streams reuse the same cutoffs."""
        if not self._cuts:
            quantiles = [i / self._deliveries for i in range(1, self._deliveries)]
            self._cuts = (
                df.agg(F.percentile_approx(time_col, quantiles, 100)).first()[0] or []
            )
        return self._stage(df, count_cutoffs_before(time_col, self._cuts))

    def out_of_order(self, df: DataFrame, *key_cols: Column | str) -> DataFrame:
        """Stream the rows in hash-partitioned batches. Rows with the same ``key_cols`` arrive in the same batch."""
        return self._stage(df, F.pmod(F.xxhash64(*key_cols), self._deliveries))

    def run(self, writer: DataStreamWriter) -> None:
        """Release the batches one at a time, restarting the job from its checkpoint for each."""
        for batch_index in range(self._deliveries):
            self._held.land(batch_index)
            run_available_now(self._spark, writer)

    def _stage(self, df: DataFrame, batch_index: Column) -> DataFrame:
        self._streams += 1
        self._held.hold(name := f"stream{self._streams}", df, batch_index)
        return read_file_stream(self._spark, self._held.landed.path(name), df.schema)
