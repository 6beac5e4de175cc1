import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries
from candlemill.llm.mixing import sample_hypergeometric, plan_mix, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    uses_python_execution,
    split_words,
    table,
    write_tables,
)
from tests.support import executed_plan, collect_rows, values


def make_corpus() -> list[dict]:
    rng = Random(9)
    sources = (
        ["hot"] * 600
        + ["Z"] * 150
        + ["é"] * 90
        + ["😀"] * 5
        + ["￿"] * 40
        + [""] * 120
        + [None] * 100
    )
    rows = [(source, "w " * rng.randint(1, 300)) for source in sources]
    rows += [
        *(("hot", text) for text in EDGE_CASE_TEXTS),
        ("hot", "w " * 30_000),
        ("wordless", None),
    ]
    return [
        {"doc_id": doc_id, "source": source, "text": text}
        for doc_id, (source, text) in enumerate(rows)
    ]


def redistribute_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        active_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in targets
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_source_totals_are_within_half_a_document_of_targets(spark, tmp_path):
    docs = make_corpus()
    result = queries.source_mix(spark, write_tables(tmp_path, documents=docs))
    assert not uses_python_execution(result)
    rows = sorted(collect_rows(result), key=lambda row: row["doc_id"])
    sizes = Counter()
    by_source = defaultdict(list)
    for doc, row in zip(docs, rows, strict=True):
        assert row["size"] == len(split_words(doc["text"]))
        assert row["taken"] == row["size"] * row["copies"] <= 3 * row["size"]
        assert row["size"] or not row["copies"]
        sizes[doc["source"]] += row["size"]
        by_source[doc["source"]].append(row)
    for source, target in redistribute_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert np.ptp([row["copies"] for row in source_rows if row["size"]] or [0]) <= 1

    reordered = plan_mix(
        table(spark, "documents", reversed(docs)).repartition(5), queries.SOURCE_WEIGHTS
    ).report()
    assert sorted(collect_rows(reordered), key=lambda row: row["doc_id"]) == rows


def test_shards_preserve_source_proportions_in_random_order(spark):
    docs = table(
        spark,
        "documents",
        [{"doc_id": i, "source": "abc"[i % 3], "text": "w " * 10} for i in range(3000)],
    )
    mix = plan_mix(
        docs, {"a": 3, "b": 1}, budget_share=0.8, block_words=20, min_shards=5
    )
    assert executed_plan(mix.rows(docs)).count(" Exchange ") == 1
    mixed = mix.rows(docs).toPandas()
    assert mixed.groupby("source").size().to_dict() == {"a": 1800, "b": 600}
    assert not mixed.duplicated(["doc_id", "epoch"]).any()
    for _, shard in mixed.groupby("shard"):
        assert list(shard["position"]) == list(range(480))
        assert (shard["source"] == "a").mean() == pytest.approx(0.75, abs=0.1)
        assert abs(shard["position"].corr(shard["source"] == "a")) < 0.2


def test_split_quotas_is_exact_with_hypergeometric_variance(spark):
    quotas = [30_000, 0, 1, 9_000, 61_007]
    num_shards = 300
    sources = spark.createDataFrame(
        list(enumerate(quotas)), "source_id int, quota long"
    )
    ranges = (
        split_quotas(sources, num_shards, seed=1).toPandas().sort_values("first_slot")
    )
    totals = ranges.groupby("shard")["slots"].sum()
    assert (len(totals), totals.min(), totals.max()) == (num_shards, 333, 334)
    for source_id, source_ranges in ranges.groupby("source_id"):
        assert [*source_ranges["first_slot"], quotas[source_id]] == [
            0,
            *source_ranges["slots"].cumsum(),
        ]
    assert ranges[ranges["source_id"] == 0]["slots"].var() == pytest.approx(
        333 * 0.3 * 0.7, rel=0.25
    )


def test_split_quotas_preserves_totals_and_variance_for_100k_sources(spark):
    sources = spark.range(100_000).selectExpr(
        "id AS source_id", "IF(id = 77777, 60000, id % 3) AS quota"
    )
    ranges = (
        split_quotas(sources, 200, seed=2)
        .toPandas()
        .sort_values(["source_id", "first_slot"])
    )
    totals = ranges.groupby("shard")["slots"].sum()
    by_source = ranges.groupby("source_id")["slots"]
    assert (list(totals.index), totals.min(), totals.max()) == (
        list(range(200)),
        799,
        800,
    )
    assert by_source.sum().to_dict() == dict(
        values(sources.where("quota > 0"), "source_id", "quota")
    )
    assert (ranges["first_slot"] + ranges["slots"] == by_source.cumsum()).all()
    # Check a single source, sources in the same buckets, and sources spread across all buckets.
    for mask in (
        ranges["source_id"] == 77_777,
        ranges["source_id"] < 30_000,
        ranges["source_id"] % 5 == 0,
    ):
        slot_counts = ranges[mask].groupby("shard")["slots"].sum()
        assert slot_counts.var() == pytest.approx(
            slot_counts.mean() * (1 - slot_counts.mean() / 800), rel=0.3
        )


def test_meets_targets_for_thousands_of_sources_with_dataframe_weights(spark):
    rng = Random(10)
    sizes = {f"host{i:04d}": rng.choice([1, 2, 50, 400]) for i in range(4200)} | {
        None: 9
    }
    docs = table(
        spark,
        "documents",
        [
            {"doc_id": 1, "source": name, "text": "w " * size}
            for name, size in sizes.items()
        ],
    )
    weights = [(name, i % 3 + 1) for i, name in enumerate(sizes)] + [
        ("host0002", 1),
        ("absent", 9),
    ]
    rows = collect_rows(
        plan_mix(
            docs,
            spark.createDataFrame(weights, "source string, weight int"),
            block_words=64,
        ).report()
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        redistribute_targets(sizes)
    )
    assert all(abs(row["taken"] - row["target"]) <= row["size"] / 2 for row in rows)


def test_samples_follow_hypergeometric_distribution(spark):
    def uniform(value):
        return (F.pmod(F.xxhash64("id", value), 2**40) + 0.5) / 2**40

    sample = sample_hypergeometric(
        *(F.lit(arg).cast("long") for arg in (7, 4, 6)), uniform
    )
    observed = Counter(values(spark.range(20_000).select(sample.alias("good")), "good"))
    expected = {
        k: math.comb(7, k) * math.comb(4, 6 - k) / math.comb(11, 6) for k in range(2, 7)
    }
    assert {k: count / 20_000 for k, count in observed.items()} == pytest.approx(
        expected, abs=0.01
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "a b"} for doc_id in (1, 1, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("doc", "size", "shard", "row")}
    )
    mix = plan_mix(docs, {None: 1}, budget_share=2)
    assert values(mix.report(), "doc_id", "source_size", "taken") == [
        (doc_id, 6, 4) for doc_id in (None, 1, 1)
    ]
    mixed = mix.rows(docs, with_places=False)
    assert mixed.dtypes == docs.dtypes
    assert values(mixed, "doc_id", "shard") == [(None, "old")] * 2 + [(1, "old")] * 4


@pytest.mark.parametrize("weights", [[], [-1], {"a": math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(table(spark, "documents", []), weights)
