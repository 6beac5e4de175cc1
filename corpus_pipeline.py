"""Turn raw documents into a tokenized training mix: clean, classify, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the directory of input tables. All stages but the last
preserve their input columns, even those whose names collide with intermediate columns. Every stage processes very
long texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.minhash import drop_near_duplicates
from candlemill.llm.mixing import plan_mix
from candlemill.llm.quality_classifier import fit_quality
from candlemill.llm.quality_rules import clean_documents
from candlemill.llm.queries import (
    MIN_QUALITY,
    SOURCE_WEIGHTS,
    encode_and_decode,
    read_documents,
    training_rows,
)
from candlemill.llm.training import fit_on_executor, text_score
from candlemill.session import materialize


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts fail the minimum word count. Rows are evaluated independently, so duplicates and null ids are kept.
    """
    return clean_documents(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-nearest-neighbours classifier scores below ``MIN_QUALITY``.

    The model is trained on the raw table, which holds the texts as they were labelled and still has the negative examples.
    The threshold is inclusive, and a null text is scored as an empty string. Rows are evaluated independently, so
    duplicates and null ids are kept.
    """
    model = fit_on_executor(training_rows(spark, sf_dir, "quality"), fit_quality)
    return docs.filter(text_score(docs, model) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 80 percent of their five-word shingles, and keep each cluster's smallest id.

    All rows with that id are kept, including duplicates. Rows with a null id or no words never match and are also kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, and shuffle the result into shards.

    Null sources and ids are ordinary values. Texts with no words are never sampled; identical rows are sampled equally often.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).rows(docs, with_places=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null and empty texts have no tokens. Every row yields one row, including duplicates and null ids. Other columns are dropped.
    """
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", clean_by_rules),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
