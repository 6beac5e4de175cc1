"""Shared text classifier utilities: the holdout split, size-limited training samples, and map-side scoring."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.llm.columns import sanitize_text
from candlemill.llm.runtime import BATCH_BYTES, lookup_table, prepare_workers
from candlemill.session import materialize


class Scorer(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray:
        """Return a score in [0, 1] for each text, where higher means label 1 is more likely."""


@dataclass(frozen=True)
class LabelledSample:
    """Full texts and their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> LabelledSample:
        """Build a sample from the output of ``sample_labelled_documents``, sorted by ``doc_id``."""
        table = table.sort_by("doc_id")
        return cls(
            table["text"].combine_chunks(), table["label"].to_numpy().astype(np.int64)
        )

    def batches(self) -> Iterator[pa.Array]:
        """Yield the texts in order, in batches of about ``BATCH_BYTES``. An empty sample yields one empty batch."""
        batch_ids = (
            np.cumsum(pc.binary_length(self.texts).to_numpy(), dtype=np.int64)
            // BATCH_BYTES
        )
        offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(batch_ids)]
        return (self.texts[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def prior(self) -> float:
        """The Laplace-smoothed prior probability of label 1."""
        return (self.labels.sum() + 1) / (len(self.labels) + 2)


def held_out(num_folds: int = 5) -> Column:
    """Return a boolean column indicating whether ``doc_id`` is in the fold held out for evaluation.

    The result is null for a null id. Such rows are scored but cannot have a label, so training and evaluation skip them.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, **limits: int
) -> LabelledSample:
    """Run ``sample_labelled_documents`` with the given ``limits`` and collect the result to the driver."""
    return LabelledSample.of(
        sample_labelled_documents(docs, labels, label, **limits).toArrow()
    )


def fit_on_executor(
    sample_df: DataFrame, fit: Callable[[LabelledSample], Scorer]
) -> Scorer:
    """Fit a model to ``sample_labelled_documents`` output on an executor, so only the model uses driver memory."""
    prepare_workers(sample_df.sparkSession)
    schema = to_arrow_schema(sample_df.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(
            LabelledSample.of(
                pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
            )
        )
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    return pickle.loads(
        sample_df.coalesce(1)
        .mapInArrow(fit_partition, "model binary")
        .collect()[0]
        .model
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int = 8192,
    max_bytes: int = 48 << 20,
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents whose full texts total at most ``max_bytes``.

    Documents are selected by a hash of their id, so the sample is independent of partitioning. A document that exceeds
    the remaining byte budget is skipped. Labels other than 0 and 1, labels with no matching document and ids with
    conflicting labels are excluded. Rows are deduplicated, and null text is treated as empty.
    """
    sort_keys = F.xxhash64("doc_id"), "doc_id"
    label_value = F.col(label).try_cast("double")
    sampled_labels = lookup_table(
        labels.where(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("label"))
        .where("label IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
    )
    texts = materialize(texts.agg(F.min(sanitize_text()).alias("text")))
    skipped_ids, remaining_bytes = [], max_bytes
    for doc_id, size in (
        texts.select("doc_id", F.octet_length("text"))
        .orderBy(*sort_keys)
        .limit(max_rows)
        .collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            skipped_ids.append(doc_id)
    return texts.where(~F.col("doc_id").isin(skipped_ids))


def score_documents(docs: DataFrame, model: Scorer, threshold: float) -> DataFrame:
    """Add the model's ``score`` for each text, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    The model is broadcast; its size is determined by its hyperparameters. No shuffle is needed, and scores depend only
    on the text. Null text is scored as empty, and long texts are not truncated. All rows, including duplicates, and all
    other columns are preserved; existing ``score`` and ``predicted`` columns are overwritten. Empty input gives empty
    output.
    """
    scored = docs.withColumn("score", text_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_score(docs: DataFrame, model: Scorer) -> Column:
    """Return the ``score`` of ``score_documents`` as a column expression over ``docs``."""
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts), pa.float64())

    return score(sanitize_text())
