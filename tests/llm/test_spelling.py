"""Test spelling variant grouping against a brute-force pairwise comparison of synthetic words."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.llm.bloom import build_filter_parts
from candlemill.llm.spelling import (
    EditHasher,
    group_variants,
    index_words,
    find_single_edit_pairs,
    find_candidate_edits,
    word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, table
from tests.support import values

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", lower_ascii(text))


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if first == second or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_corrections(occurrences: Iterable[str]) -> list[tuple]:
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 5 and n >= 3
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_match = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in best_match.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in sorted(counts.items())
    ]


def make_similar_word_texts() -> list[str | None]:
    """Generate texts from a small alphabet so that most words have single-edit neighbours.

    Also includes a long correction chain and words whose length is beyond the last shard.
    """
    rng = Random(21)
    short_words = [
        "".join(rng.choices("abÉé×", k=rng.randint(4, 6))) for _ in range(1200)
    ]
    words = [word for word in short_words for _ in range(rng.choice([1, 3, 3, 6, 12]))]
    words += ["z" * (5 + step) for step in range(9) for _ in range(3 << step)]
    words += [
        word
        for size in (63, 64, 65, 2999)
        for word in ("x" * size, "x" * (size - 1) + "ÿ")
    ] * 3
    rng.shuffle(words)
    mixed_case = [
        word.replace("a", "A") if rng.random() < 0.3 else word for word in words
    ]
    texts = [
        rng.choice(" \n1-😀").join(mixed_case[start : start + 50])
        for start in range(0, len(mixed_case), 50)
    ]
    return [*texts, *EDGE_CASE_TEXTS * 6]


def build_vocabulary(spark, words: Iterable[str]):
    return index_words(
        spark.createDataFrame(pa.table({"word": sorted(words)})).withColumn(
            "n", F.lit(1)
        )
    )


@pytest.mark.parametrize(
    "filter_sizes", [{}, {"bits_per_word": 1, "max_filter_bytes": 80}]
)
def test_groups_match_brute_force_even_with_saturated_partitioned_bloom_filters(
    spark, filter_sizes
):
    texts = make_similar_word_texts()
    expected = brute_force_corrections(
        word for text in texts for word in extract_words(text)
    )
    assert ("zzzzz", "zzzzzz", "z" * 13, 3, 1, 6) in expected
    assert (
        values(
            group_variants(word_occurrences(documents(spark, texts)), **filter_sizes),
            *COLUMNS,
        )
        == expected
    )


def test_handles_ties_ratios_nulls_duplicate_rows_and_column_collisions(spark):
    texts = ["house " * 3, "mouse louse " * 3, "horse " * 2, "Hoüse", None]
    docs = table(
        spark, "documents", [{"doc_id": None, "text": text} for text in texts] * 2
    )
    colliding_cols = {
        name: F.lit("old") for name in ("run", "n", "id", "key", "form", "root")
    }
    occurrences = word_occurrences(
        docs.withColumns(colliding_cols | {"word": F.lit("old")})
    ).withColumns(colliding_cols)
    with_nulls = occurrences.union(occurrences.withColumn("word", F.lit(None)))
    assert values(group_variants(with_nulls, min_count=2, min_ratio=1.5), *COLUMNS) == [
        ("horse", "house", "house", 4, 2, 6),
        ("house", None, "house", 6, 4, None),
        ("hoüse", "house", "house", 2, 2, 6),
        ("louse", None, "louse", 6, 2, None),
        ("mouse", None, "mouse", 6, 2, None),
    ]
    with pytest.raises(ValueError, match="circle"):
        group_variants(occurrences, min_ratio=1)


@pytest.mark.parametrize("texts", [[], [None, "", "few tiny ones"]])
def test_returns_no_rows_without_eligible_words(spark, texts):
    assert group_variants(word_occurrences(documents(spark, texts))).collect() == []


def test_bloom_filter_prunes_edits_before_shuffle_and_respects_part_size_limit(spark):
    rng = Random(22)
    words = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(8, 11)))
        for _ in range(20_000)
    }
    vocabulary = build_vocabulary(spark, words)
    num_probes = sum(ord("z") - ord(letter) + 1 for word in words for letter in word)
    assert 0 < find_candidate_edits(vocabulary).count() < num_probes / 2000
    assert find_single_edit_pairs(vocabulary).isEmpty()

    parts = list(build_filter_parts(vocabulary, 32, 30_000))
    sorted_words = sorted(words)
    lengths = np.array([len(word) for word in sorted_words])
    keys = EditHasher(pa.array(sorted_words)).keys()
    assert [part.blocks.nbytes <= 30_000 for part in parts] == [True] * 3
    assert set(sum(part.may_hold(lengths, keys).astype(int) for part in parts)) == {1}


def test_join_resolves_hash_collisions(spark):
    # A Thue-Morse word and its complement collide under every polynomial hash modulo 2^64.
    first, second = (
        "".join(alphabet[i.bit_count() % 2] for i in range(2048))
        for alphabet in ("ab", "ba")
    )
    assert len(set(EditHasher(pa.array([first, second])).keys())) == 1
    pairs = find_single_edit_pairs(
        build_vocabulary(spark, [first, second, f"{first}c"])
    )
    assert values(pairs, "word", "other") == [(f"{first}c", first)]
