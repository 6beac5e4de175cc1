from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm import minhash, queries, runtime
from candlemill.llm.components import connected_components
from candlemill.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    hamming_join,
    near_duplicates,
)
from candlemill.llm.shingles import ShingleSets
from candlemill.llm.tiles import assign_blocks, group_by_tile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    make_documents,
    smallest_linked,
    split_words,
    table,
    words,
    write_tables,
)
from tests.support import values


def texts() -> list[str | None]:
    """Build a shuffled corpus for deduplication tests.

    Includes exact duplicates, variants near the similarity threshold, a chain of overlapping texts,
    texts sharing a passage, and pairs exactly at and just below the threshold.
    """
    rng = Random(12)

    def replace_words(original: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), num_edits)
        return [
            f"new{rng.random()}" if pos in positions else word
            for pos, word in enumerate(original)
        ]

    base, passage, stream, long_doc = (
        words(rng, size) for size in (120, 60, 400, 30_000)
    )
    numbered = [[f"{prefix}{i}" for i in range(104)] for prefix in "pq"]
    word_lists = [replace_words(base, rng.randint(1, 3)) for _ in range(120)]
    word_lists += [stream[start : start + 150] for start in range(0, 250, 10)]
    word_lists += [passage + words(rng, 30) for _ in range(30)]
    word_lists += [
        numbered[0],
        numbered[0][:89],
        numbered[1],
        numbered[1][:88],
        long_doc,
        replace_words(long_doc, 100),
    ]
    word_lists += [words(rng, 50)] * 40
    corpus = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        "Two\tWORDS",
        "two words ",
        "two words more",
        "É",
        "é",
    ]
    return rng.sample(corpus, len(corpus))


def brute_force_clusters(corpus: list[str | None], percent: int) -> list[tuple]:
    tokenized = [split_words(lower_ascii(text)) for text in corpus]
    shingles = [
        {tuple(doc[start : start + 5]) for start in range(max(len(doc) - 4, bool(doc)))}
        for doc in tokenized
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in smallest_linked(range(len(shingles)), edges).items()
    ]


def test_clusters_match_brute_force(spark, tmp_path):
    result = queries.minhash_duplicates(
        spark, write_tables(tmp_path, documents=make_documents(texts()))
    )
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts(), 85)


def test_clusters_match_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    result = near_duplicates(
        table(spark, "documents", make_documents(texts())), MinHashConfig(block_rows=16)
    )
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts(), 80)


def test_hamming_join_matches_all_signatures_within_guaranteed_distance(spark):
    config = MinHashConfig()
    rng = np.random.default_rng(13)
    rows = []
    for pair in range(config.symbols + 1):
        signature = rng.integers(0, 256, (config.chunks, 8), np.uint8)
        mutated = signature.copy()
        mutated[:, :2] += 1
        # The worst case has two mismatches in all but one chunk. The last pair has two in every chunk.
        if pair < config.symbols:
            chunk, pos = divmod(pair, 8)
            mutated[chunk] = signature[chunk] + (np.arange(8) == pos)
            assert (signature != mutated).sum() == config.guaranteed_distance
        rows += enumerate(
            (sig.view(np.int64).ravel().tolist() for sig in (signature, mutated)),
            2 * pair,
        )
    clusters = hamming_join(
        spark.createDataFrame(rows, "id long, signature array<long>"), config
    ).clusters
    assert values(clusters, "id", "group") == [
        (i, i - i % 2) for i in range(2 * config.symbols)
    ]


def test_chain_shuffle_volume_is_linear_and_clusters_split_only_at_gaps(
    spark, monkeypatch
):
    shuffle_counts = []
    original_verdicts = minhash._verdicts
    original_forests = minhash._forests

    def spy_on(step, sets_per_row: int):
        def wrapper(df, items, matcher):
            shuffle_counts.append(
                df.count() * sets_per_row
                if isinstance(matcher, minhash._JaccardMatcher)
                else 0
            )
            return step(df, items, matcher)

        return wrapper

    def count_shuffled_sets(length: int) -> int:
        # Slide the window three words per text. The middle step is just large enough to fall below the threshold.
        starts = [3 * i + (i >= length // 2) * 10 for i in range(length)]
        ids = Random(length).sample(range(length), length)
        chain = [
            " ".join(f"w{i}" for i in range(start, start + 104)) for start in starts
        ]
        docs = table(
            spark,
            "documents",
            ({"doc_id": doc_id, "text": text} for doc_id, text in zip(ids, chain)),
        )
        shuffle_counts.clear()
        actual = dict(
            values(
                near_duplicates(docs, MinHashConfig(block_rows=32)),
                "doc_id",
                "component_id",
            )
        )
        halves = ids[: length // 2], ids[length // 2 :]
        assert actual == {doc_id: min(half) for half in halves for doc_id in half}
        return sum(shuffle_counts)

    monkeypatch.setattr(minhash, "_verdicts", spy_on(original_verdicts, 2))
    monkeypatch.setattr(minhash, "_forests", spy_on(original_forests, 1))
    assert count_shuffled_sets(1200) <= 4.5 * count_shuffled_sets(300)


@pytest.mark.parametrize("percent", [46, 50, 60, 70, 75, 85])
def test_supported_thresholds_achieve_reported_recall(percent):
    config = MinHashConfig(percent, shingle_words=1)
    num_pairs = 1000
    corpus = [
        " ".join(f"w{pair}-{i}" for i in range(size))
        for pair in range(num_pairs)
        for size in (100, percent)
    ]
    signatures = ShingleSets.of_texts(pa.array(corpus), 1).signatures(config.symbols)
    mismatches = (
        (signatures[::2] != signatures[1::2])
        .reshape(num_pairs, config.chunks, -1)
        .sum(axis=2)
    )
    recall = (
        (mismatches.min(axis=1) <= 1)
        & (mismatches.sum(axis=1) <= config.accepted_distance)
    ).mean()
    assert recall >= max(0.9, config.recall - 0.02)


def test_low_threshold_clusters_match_brute_force(spark):
    corpus = [
        " ".join(f"w{group}-{i}" for i in range(size))
        for group in range(20)
        for size in (104, 60, 12)
    ]
    result = near_duplicates(
        table(spark, "documents", make_documents(corpus)), MinHashConfig(50)
    )
    assert values(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(corpus, 50)


@pytest.mark.parametrize(
    "layout",
    [{"min_percent": 40}, {"min_percent": 60, "chunks": 12}, {"min_percent": 101}],
)
def test_rejects_config_with_low_recall_or_invalid_threshold(layout):
    with pytest.raises(ValueError):
        MinHashConfig(**layout)


def test_signature_agreement_estimates_jaccard_similarity():
    corpus = [
        " ".join(f"w{pair}-{i}" for i in range(start, start + 94))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of_texts(pa.array(corpus), 5).signatures(96)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(96 * 0.2, rel=0.05)
    assert distances.var() == pytest.approx(96 * 0.2 * 0.8, rel=0.25)


def test_tiling_bounds_tile_size_and_skips_groups_without_host_rows(spark):
    members = spark.range(20_000).selectExpr(
        "id", "id % 2 AS group", "id % 200 = 0 AS host"
    )
    tile_sizes = group_by_tile(assign_blocks(members, F.lit(1 / 128))).count()
    assert set(values(tile_sizes, "group")) == {0}
    assert tile_sizes.count() == 79 and max(values(tile_sizes, "count")) < 300


def test_connected_components_handles_long_chains_and_hubs(spark):
    path = Random(14).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (-3, -2),
        (-2, -3),
    ]
    expected = smallest_linked({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges, "id long, other long"))
    assert dict(values(result, "id", "component_id")) == {
        node: root for node, root in expected.items() if node != root
    }


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "a b"} for doc_id in (1, 1, 2, 2, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("id", "kept", "digest", "sketch", "group")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "kept") == [
        (doc_id, "old") for doc_id in (None, 1, 1)
    ]


def test_id_with_multiple_texts_merges_their_clusters(spark):
    long_text = " ".join(f"w{i}" for i in range(100))
    rows = [
        (1, "a b"),
        (2, "c d"),
        (3, long_text),
        (7, "a b"),
        (7, "c d"),
        (7, f"{long_text} more"),
        (7, None),
        (8, "e f"),
    ]
    result = near_duplicates(
        table(
            spark,
            "documents",
            ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        )
    )
    assert values(result, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        *[(7, 1)] * 3,
        (7, 7),
        (8, 8),
    ]
