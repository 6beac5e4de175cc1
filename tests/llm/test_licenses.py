import re
import time
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries, sql
from candlemill.llm.license_templates import NOTICES, TEMPLATES, FULL_NOTICES, Template
from candlemill.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    make_documents,
    prose,
    uses_python_execution,
    table,
    write_tables,
)
from tests.support import values

TEMPLATE_WORDS = [f"w{i}" for i in range(20)]
FUZZY_TEMPLATE = Template(
    "twenty", "twenty", " ".join(TEMPLATE_WORDS), max_edit_percent=20
)


def test_base_license_positions_match_sql(spark, tmp_path):
    rng = Random(3)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general",
        "PUBLIC",
        "MİT",
        "é",
    ]
    fuzzed_texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n_-.\xa0") for _ in range(30))
        for _ in range(150)
    ]
    trailing_matches = [prose(rng, 3000) + " General-Public_License", "general public"]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, *trailing_matches, "mit license " * 500]
    data_dir = write_tables(tmp_path, documents=make_documents(texts))
    result = queries.license_scan(spark, data_dir)
    assert not uses_python_execution(result)
    assert_matches_sql(result, data_dir, sql.BASE_LICENSES)


def test_spans_tolerate_insertions_and_deletions_within_edit_limit(spark):
    word_lists = [
        ["x", "y", *TEMPLATE_WORDS, "z"],
        [
            *TEMPLATE_WORDS[:5],
            "x",
            *TEMPLATE_WORDS[5:10],
            "y",
            *TEMPLATE_WORDS[10:15],
            "z",
            *TEMPLATE_WORDS[15:],
        ],
        [*TEMPLATE_WORDS[:6], *TEMPLATE_WORDS[8:14], *TEMPLATE_WORDS[16:]],
        [*TEMPLATE_WORDS[:6], *TEMPLATE_WORDS[9:14], *TEMPLATE_WORDS[16:]],
        [*TEMPLATE_WORDS[10:], *TEMPLATE_WORDS[:10]],
        [*TEMPLATE_WORDS, *TEMPLATE_WORDS],
        TEMPLATE_WORDS[2:-1],
    ]
    spans = find_license_spans(
        documents(spark, map(" ".join, word_lists)), [FUZZY_TEMPLATE]
    )
    assert values(spans, "doc_id", "first_word", "end_word", "similarity") == [
        (0, 2, 22, 1.0),
        (1, 0, 23, 0.85),
        (2, 0, 16, 0.8),
        (5, 0, 20, 1.0),
        (5, 20, 40, 1.0),
        (6, 0, 17, 0.85),
    ]


def test_notice_and_alias_labels_are_merged_with_base_labels(spark):
    bsd_text = next(notice.text for notice in NOTICES if notice.label == "bsd")
    texts = [
        "MIT License; Licensed under CC BY-NC 4.0.",
        bsd_text.replace("binary", "compiled"),
        prose(Random(4), 500),
    ]
    actual = values(
        scan_licenses(documents(spark, texts)),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    )
    assert actual == [
        (0, "mit", "cc-by-nc,mit", 1.0),
        (1, "", "bsd", pytest.approx(20 / 21)),
        (2, "", "", 0.0),
    ]


def extract_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def min_edit_distances(
    template_words: list[str], word_hashes: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance from ``template_words`` to any contiguous span of each ``word_hashes`` row."""
    positions = np.arange(word_hashes.shape[1] + 1)
    costs = np.zeros((len(word_hashes), len(positions)), np.int64)
    for word in template_words:
        step_costs = np.minimum(
            costs[:, :-1] + (word_hashes != hash(word)), costs[:, 1:] + 1
        )
        costs = (
            np.minimum.accumulate(
                np.hstack([costs[:, :1] + 1, step_costs]) - positions, axis=1
            )
            + positions
        )
    return costs.min(axis=1)


def test_edited_notice_labels_and_scores_match_brute_force_edit_distance(spark):
    rng, word_lists = Random(5), []
    for notice in rng.choices(NOTICES, k=1900) + rng.choices(FULL_NOTICES, k=100):
        words = extract_words(notice.text)
        for _ in range(rng.randint(0, len(words) * notice.max_edit_percent // 100 + 1)):
            pos = rng.randrange(len(words))
            new_word = rng.choice(["zz", rng.choice(words)])
            words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
        word_lists.append(["qq"] * rng.randrange(4) + words + ["qq"] * rng.randrange(4))

    labels = [set() for _ in word_lists]
    scores = np.zeros(len(word_lists))
    for offset, batch in ((0, word_lists[:1900]), (1900, word_lists[1900:])):
        width = max(map(len, batch))
        hashes = np.array(
            [[*map(hash, words), *[0] * (width - len(words))] for words in batch]
        )
        for template in TEMPLATES:
            template_words = extract_words(template.text)
            for doc_id, distance in enumerate(
                min_edit_distances(template_words, hashes), offset
            ):
                if distance <= len(template_words) * template.max_edit_percent // 100:
                    labels[doc_id].add(template.label)
                    scores[doc_id] = max(
                        scores[doc_id], 1 - distance / len(template_words)
                    )
    actual = values(
        scan_licenses(documents(spark, map(" ".join, word_lists))),
        "doc_id",
        "labels",
        "score",
    )
    assert actual == [
        (i, ",".join(sorted(names)), pytest.approx(scores[i]))
        for i, names in enumerate(labels)
    ]


def test_full_notices_distinguish_variants_and_versions(spark):
    # Mimic real notices by filling in a fictional copyright holder and replacing numbering with bullets.
    texts = [
        re.sub(r" \d\. ", " * ", notice.text).replace("copyright holder ", "Acme Ltd ")
        for notice in FULL_NOTICES
    ]
    actual = values(
        scan_licenses(documents(spark, [*texts, f"{texts[1]} {texts[3]} {texts[0]}"])),
        "doc_id",
        "variants",
    )
    assert actual == list(
        enumerate(
            [
                *(notice.variant for notice in FULL_NOTICES),
                "bsd-2-clause,bsd-3-clause,gpl-2.0",
            ]
        )
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "mit license"),
        (1, "mit license"),
        (1, "a mit license"),
        (None, "apache license"),
    ]
    docs = table(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("doc", "words", "hash", "label", "score")}
    )
    assert values(scan_licenses(docs), "doc_id", "n_base", "first_word", "labels") == [
        (None, 1, 0, "apache"),
        (1, 1, 0, "mit"),
        (1, 1, 0, "mit"),
        (1, 1, 1, "mit"),
    ]


def test_long_text_with_many_matches_scans_in_linear_time(spark):
    start = time.monotonic()
    result = scan_licenses(documents(spark, ["the MIT license, " * 100_000]))
    assert values(result, "n_words", "n_base", "first_word", "last_word") == [
        (300_000, 100_000, 1, 299_998)
    ]
    assert time.monotonic() - start < 120


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="empty"):
        find_license_spans(documents(spark, ["a"]), [Template("empty", "none", "...")])
