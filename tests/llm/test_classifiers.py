"""Test the quality and toxicity classifiers on synthetic texts that use invented words as insults."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.quality_classifier import fit_quality
from candlemill.llm.toxicity import fit_toxicity
from candlemill.llm.training import (
    LabelledSample,
    fit_on_executor,
    collect_labelled_sample,
    sample_labelled_documents,
    score_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    junk,
    make_documents,
    prose,
    table,
    write_tables,
)
from tests.support import values

INSULTS = ["gruffwock", "dolphuck", "squawdy"]
CLASSIFIERS = [
    (queries.quality_scores, "quality", 0.3),
    (queries.toxicity_scores, "toxic", 0.5),
]


def insert_insults(random: Random, text: str, insults: list[str]) -> str:
    tokens = text.split(" ")
    for _ in range(2 + len(tokens) // 60):
        tokens.insert(random.randrange(len(tokens)), random.choice(insults))
    return " ".join(tokens)


def make_labelled_corpus(size: int = 600) -> tuple[list[str], list[dict]]:
    random, texts, labels = Random(15), [], []
    for doc_id in range(size):
        is_high_quality = random.random() > 0.2
        is_toxic = random.random() < 0.15
        text = (prose if is_high_quality else junk)(random, random.randint(30, 300))
        texts.append(insert_insults(random, text, INSULTS) if is_toxic else text)
        labels.append(
            {"doc_id": doc_id, "quality": int(is_high_quality), "toxic": int(is_toxic)}
        )
    return texts, labels


def make_sample(label: str) -> LabelledSample:
    texts, labels = make_labelled_corpus()
    return LabelledSample(pa.array(texts), np.array([row[label] for row in labels]))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("query", "label", "threshold"), CLASSIFIERS)
def test_predicts_holdout_labels_without_leakage(
    spark, tmp_path, query, label, threshold
):
    texts, labels = make_labelled_corpus()
    docs = make_documents([*texts, *EDGE_CASE_TEXTS, prose(Random(16), 100_000)])
    scored = (
        query(spark, write_tables(tmp_path / "true", documents=docs, labels=labels))
        .toPandas()
        .set_index("doc_id")
    )
    scored = scored.sort_index()
    assert list(scored["held_out"]) == [is_held_out(doc["doc_id"]) for doc in docs]
    assert (
        scored["score"].between(0, 1).all()
        and (scored["predicted"] == (scored["score"] >= threshold)).all()
    )
    is_correct = [
        scored["predicted"][row["doc_id"]] == row[label]
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert np.mean(is_correct) >= 0.98

    flipped_labels = [
        row | {label: 1 - row[label]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    modified_docs = [
        doc | {"lang": "xx", "source": str(doc["doc_id"])} for doc in reversed(docs)
    ]
    rescored = query(
        spark,
        write_tables(
            tmp_path / "flipped", documents=modified_docs, labels=flipped_labels
        ),
    )
    assert column(rescored, "score") == pytest.approx(list(scored["score"]), abs=1e-9)


def test_toxicity_model_generalizes_to_unseen_misspellings():
    random = Random(17)
    model = fit_toxicity(make_sample("toxic"))
    clean_texts = [prose(random, 80) for _ in range(50)]
    misspelt_texts = [
        insert_insults(random, text, ["gruffwok", "DOLPHUCKS!", "squaawdy"])
        for text in clean_texts
    ]
    assert (model.score(pa.array(misspelt_texts)) >= 0.5).mean() >= 0.95
    assert model.score(pa.array(clean_texts)).max() < 0.5


def test_knn_scores_match_brute_force_search():
    random = Random(18)
    sample = make_sample("quality")
    noisy_sample = LabelledSample(
        sample.texts, np.array([random.randint(0, 1) for _ in sample.labels])
    )
    model = fit_quality(noisy_sample, neighbours=5)
    texts = pa.array([prose(random, 50) for _ in range(300)])
    for vector, score in zip(
        np.vstack(model.space.embed(texts)), model.score(texts), strict=True
    ):
        nearest = sorted(
            zip(model.vectors @ vector, noisy_sample.labels), reverse=True
        )[:5]
        assert score == pytest.approx(
            sum(cosine * label for cosine, label in nearest)
            / sum(c for c, _ in nearest)
        )


def test_knn_includes_ties_and_uses_prior_for_empty_text():
    model = fit_quality(
        LabelledSample(pa.array(["same text"] * 4), np.array([0, 1, 1, 1])),
        neighbours=1,
    )
    assert model.score(pa.array(["same text", ""])) == pytest.approx([0.75, 4 / 6])


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fit_handles_empty_and_single_class_samples(fit):
    texts = pa.array(["some words here", ""])
    assert list(fit(LabelledSample(texts[:0], np.zeros(0, int))).score(texts)) == [
        0.5,
        0.5,
    ]
    assert fit(LabelledSample(texts, np.ones(2, int))).score(texts).min() > 0.5
    assert fit(LabelledSample(texts, np.zeros(2, int))).score(texts).max() < 0.5


def test_executor_fit_matches_driver_fit(spark):
    texts, labels = make_labelled_corpus(60)
    inputs = documents(spark, texts), table(spark, "labels", labels), "quality"
    executor_model = fit_on_executor(sample_labelled_documents(*inputs), fit_quality)
    driver_model = fit_quality(collect_labelled_sample(*inputs))
    assert executor_model.score(pa.array(texts)) == pytest.approx(
        driver_model.score(pa.array(texts))
    )


def test_sample_respects_size_limits_and_excludes_invalid_labels(spark):
    docs = documents(spark, ["a", "b", "c", "d", None, "x" * 100, *"efghij"])
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (5, 1),
        (99, 1),
        (None, 1),
    ]
    labels = table(
        spark,
        "labels",
        [{"doc_id": doc_id, "toxic": label} for doc_id, label in label_rows],
    )
    sample = collect_labelled_sample(
        docs.union(docs),
        labels.withColumn("text", F.lit("clash")),
        "toxic",
        max_bytes=50,
    )
    assert (sample.texts.to_pylist(), list(sample.labels)) == (["a", ""], [1, 0])
    assert (
        len(
            collect_labelled_sample(
                docs, docs.withColumn("label", F.lit(1)), "label", max_rows=4
            ).labels
        )
        == 4
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_scoring_handles_duplicates_null_ids_and_column_name_collisions(spark, fit):
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "a b"} for doc_id in (1, 1, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("score", "predicted", "label")}
    )
    scored = score_documents(
        docs, fit(LabelledSample(pa.array(["a b"]), np.ones(1, int))), 0.5
    )
    assert values(scored, "doc_id", "predicted", "label") == [
        (doc_id, 1, "old") for doc_id in (None, 1, 1)
    ]
