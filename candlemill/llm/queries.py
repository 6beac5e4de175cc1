"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet``, and processes a full table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import bpe, warc, word_bpe
from candlemill.llm.columns import sanitize_text
from candlemill.llm.embedding_dedup import near_duplicate_vectors
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.minhash import MinHashConfig, near_duplicates
from candlemill.llm.mixing import plan_mix
from candlemill.llm.quality_classifier import fit_quality
from candlemill.llm.quality_rules import apply_rules
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.toxicity import fit_toxicity
from candlemill.llm.training import (
    LabelledSample,
    Scorer,
    held_out,
    sample_labelled_documents,
    score_documents,
)
from candlemill.session import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
CRAWL_TIME = datetime(2025, 1, 1)
# Typical Parquet row group size. Inputs with more than this per core use all cores without repartitioning.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. Repartition a few small files across all cores, since tasks cannot split a row group."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= num_cores:
        return docs
    file_sizes = docs.select("_metadata.file_path", "_metadata.file_size").distinct()
    is_small = (
        file_sizes.agg(F.sum("file_size")).first()[0] or 0
    ) <= num_cores * ROW_GROUP_BYTES
    return docs.repartition(num_cores, "doc_id") if is_small else docs


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def training_rows(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return a bounded sample of the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels, label
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, fetched_at: datetime = CRAWL_TIME
) -> DataFrame:
    """Write all pages to WARC archives in the shared scratch directory, read them back and return record metadata.

    Raises OSError if the number of records read differs from the number written.
    """
    scratch_dir = new_scratch_path(spark, "warc")
    num_written = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{scratch_dir}/archives", fetched_at
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    entries = (
        warc.read_archives(spark, f"{scratch_dir}/archives")
        .withColumns(payload_cols)
        .drop("payload", "fields")
    )
    valid_records = warc.quarantine_corrupt_ranges(entries, f"{scratch_dir}/entries")
    if (num_read := valid_records.count()) != num_written:
        raise OSError(
            f"{num_written} records were written to {scratch_dir}, but {num_read} were read back"
        )
    return warc.resolve_revisits(valid_records, *payload_cols).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counted = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    n_bytes = F.octet_length(sanitize_text()).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_documents(spark, data_dir))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Return each vector's links to near-duplicates with the same label, and its duplicate group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), min_cosine)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS).report()


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its removed line counts and whether it is kept."""
    return apply_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``bpe_round_trip`` columns for ``docs``, followed by the token ids."""
    ranks_path = resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir)
    return bpe.decode(bpe.encode(docs, ranks_path), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout fold's labels."""
    sample = LabelledSample.of(training_rows(spark, data_dir, "toxic").toArrow())
    return _score_documents(spark, data_dir, fit_toxicity(sample), MIN_TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using nearest neighbours from outside the holdout fold."""
    sample = LabelledSample.of(training_rows(spark, data_dir, "quality").toArrow())
    return _score_documents(spark, data_dir, fit_quality(sample), MIN_QUALITY)


def minhash_duplicates(
    spark: SparkSession, data_dir: str, min_percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group, based on five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), MinHashConfig(min_percent))


def word_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text, using a vocabulary with end-of-word markers."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    decoded_docs = word_bpe.decode(
        word_bpe.encode(read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    )
    return decoded_docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(word_bpe.pack_token_ids(decoded_docs), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _score_documents(
    spark: SparkSession, data_dir: str, model: Scorer, threshold: float
) -> DataFrame:
    scored = score_documents(read_documents(spark, data_dir), model, threshold)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
