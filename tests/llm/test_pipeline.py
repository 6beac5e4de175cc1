import hashlib
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlemill.llm import queries
from candlemill.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    make_documents,
    prose,
    table,
    write_tables,
)
from tests.support import executed_plan, values


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(19)
    valid_texts = [prose(rng, 150) for _ in range(90)]
    # Synthetic low-quality texts: junk that fails the rules, and uppercase prose that only the labels identify.
    uppercase_texts = [prose(rng, 150).upper() for _ in range(40)]
    invalid_texts = [*(junk(rng, 100) for _ in range(20)), *EDGE_CASE_TEXTS]
    duplicates = [
        valid_texts[0],
        f"Home | News | Help\n{valid_texts[1]}",
        f"{valid_texts[2]} The end.",
    ]
    texts = [*valid_texts, *duplicates, *uppercase_texts, *invalid_texts]
    docs = [
        {"doc_id": i, "text": text, "source": ["a", "b", None][i % 3]}
        for i, text in enumerate(texts)
    ]
    labels = [{"doc_id": i, "quality": int(i < 93)} for i in range(153)]
    input_dir = write_tables(tmp_path, documents=docs, labels=labels)
    stage_inputs = []

    def spy_on(stage):
        return lambda session, df, data_dir: stage_inputs.append(df) or stage(
            session, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, input_dir)

    raw, cleaned, classified, deduplicated, mixed = stage_inputs
    assert all(df.dtypes == raw.dtypes for df in stage_inputs)
    assert values(cleaned, "doc_id") == list(range(133))
    assert values(classified, "doc_id") == list(range(93))
    assert values(deduplicated, "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in enumerate(valid_texts)
    ]
    assert Counter(values(mixed, "source")) == {"a": 15, "b": 30, None: 45}
    assert values(encoded, "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(valid_texts[doc_id].encode()).hexdigest())
        for doc_id in values(mixed, "doc_id")
    ]


def write_labelled_tables(data_dir: Path) -> str:
    rng = Random(20)
    texts = [
        *(prose(rng, 150) for _ in range(30)),
        *(junk(rng, 100) for _ in range(10)),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 30)} for doc_id in range(len(texts))
    ]
    return write_tables(data_dir, documents=make_documents(texts), labels=labels)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1, 1, 2, 3]),
        ("quality_classifier", [None, 1, 1, 2, 3, 4, 5]),
        ("near_dedup", [None, 1, 1, 3, 4, 5]),
        ("source_mixing", [None, 1, 1, 2, 3]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_nulls_duplicates_long_text_and_column_collisions(
    spark, tmp_path, name, ids
):
    text = prose(Random(1), 150)
    long_text = prose(Random(2), 60_000)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (3, long_text),
        (4, None),
        (5, ""),
    ]
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": doc_text} for doc_id, doc_text in rows],
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ("kept", "score", "id", "size", "shard", "token_ids"), F.lit("old")
        )
    )
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, write_labelled_tables(tmp_path))
    )
    assert values(result, "doc_id") == ids
    if name == "bpe_encoding":
        assert hashlib.sha256(long_text.encode()).hexdigest() in values(
            result, "decoded_sha256"
        )
    else:
        assert result.dtypes == docs.dtypes and (long_text, "old", "old") in values(
            result, "text", "kept", "shard"
        )


def test_pipeline_runs_in_fresh_session_without_package_on_workers(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from candlemill.session import build_session
spark = build_session("local[2]", {{"spark.sql.shuffle.partitions": "2"}})
print(corpus_pipeline.run(spark, {write_labelled_tables(tmp_path)!r}).count())
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, timeout=900
    )
    assert stdout.split()[-1] == b"30"


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.token_counts,
        queries.license_scan,
        queries.embedding_duplicates,
        queries.source_mix,
        queries.quality_rule_report,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.minhash_duplicates,
        queries.word_bpe_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("row_group_bytes", "is_small"), [(queries.ROW_GROUP_BYTES, True), (1, False)]
)
def test_repartitions_only_when_input_is_a_few_small_files(
    spark, tmp_path, monkeypatch, row_group_bytes, is_small
):
    monkeypatch.setattr(queries, "ROW_GROUP_BYTES", row_group_bytes)
    docs = queries.read_documents(
        spark, write_tables(tmp_path, documents=make_documents("abcdef"))
    )
    has_idle_cores = spark.sparkContext.defaultParallelism > len(docs.inputFiles())
    assert ("Exchange" in executed_plan(docs)) == (is_small and has_idle_cores)
    assert values(docs, "text") == list("abcdef")
