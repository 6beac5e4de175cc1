import re
import string
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from candlemill.llm import queries, sql
from candlemill.llm.quality_rules import (
    BOILERPLATE_PHRASES,
    NAVIGATION_WORDS,
    Rules,
    apply_rules,
    first_violated_rule,
    clean_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    column,
    documents,
    junk,
    make_documents,
    prose,
    uses_python_execution,
    split_words,
    table,
    write_tables,
)
from tests.support import values


def test_base_metrics_match_sql(spark, tmp_path):
    rng = Random(5)
    repetitive_texts = [
        "".join(rng.choice("ab") + rng.choice("  \n\t") for _ in range(size))
        for size in range(90)
    ]
    boundary_texts = [
        " ".join(["a"] * repeats + [f"w{i}" for i in range(100 - repeats)]) + "."
        for repeats in (30, 31)
    ]
    line_cases = ["a.\na.\n a.\n\n\n \n \na.\r\na.", "#*$%&|<>@"]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        *line_cases,
        *(junk(rng, 60) for _ in range(9)),
        prose(rng, 19),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=make_documents([*texts, prose(rng, 20), prose(rng, 900) * 2]),
    )
    result = queries.quality_rule_report(spark, data_dir)
    assert not uses_python_execution(result)
    assert_matches_sql(result, data_dir, sql.BASE_QUALITY_MEASURES)
    assert result.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("window", [1, 2, 3, 7, 13, 33])
def test_repeated_word_counts_match_brute_force_for_any_window_size(spark, window):
    def count_repeated_words(text: str | None) -> int:
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        counts = Counter(ngrams)
        return len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(window)
            }
        )

    rng = Random(window)
    repetitive_texts = [
        f"{passage} {prose(rng, 9)} {passage}"
        for passage in (prose(rng, size) for size in range(40))
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, *("a " * size for size in range(40))]
    result = apply_rules(documents(spark, texts), Rules(window_words=window))
    assert column(result, "n_repeat_words") == list(map(count_repeated_words, texts))


def test_reports_first_violated_rule_for_each_line(spark):
    expected = {
        "A plain sentence.": None,
        'She said: "Go!" and went': None,
        "これは文です。": None,
        "  ": None,
        "Either a | b holds for these numbers, or else b | a does for all of them.": None,
        "The privacy policy is the subject here. " * 6: None,
        "Home | News | Shop | Help.": "navigation",
        "Start > Shoes > Boots": "navigation",
        " - Read more...": "navigation",
        "© 2024 Example. All Rights Reserved.": "boilerplate",
        "We use cookies": "boilerplate",
        "a heading without an end": "punctuation",
        "see example.com for it": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
    }
    result = documents(spark, expected).select(
        "text", first_violated_rule(F.col("text"))
    )
    assert dict(map(tuple, result.collect())) == expected


def is_prose(line: str) -> bool:
    words, lowered = split_words(line), line.lower()
    num_separators = len(re.findall(r"[|•·›]| [>»/] ", line))
    is_menu = num_separators >= 2 and len(words) < 5 * num_separators
    is_link = lowered.strip(string.whitespace + string.punctuation) in NAVIGATION_WORDS
    is_boilerplate = any(
        re.search(rf"\b{phrase}\b", lowered) for phrase in BOILERPLATE_PHRASES
    )
    has_sentence_end = "。" in line or any(
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…")) for word in words
    )
    noise_lengths = [
        len(list(run))
        for is_noise, run in groupby(line, "#*$%&<>{}!?=~^_".__contains__)
        if is_noise
    ]
    is_noisy = 10 * sum(length for length in noise_lengths if length > 1) > len(line)
    return not words or (
        has_sentence_end
        and not is_noisy
        and not is_menu
        and not (len(line) < 200 and (is_link or is_boilerplate))
    )


def test_cleaned_text_and_kept_flag_match_python_reference(spark):
    rng = Random(4)
    fragments = [
        "|",
        "•",
        ">",
        "/",
        "Home",
        "Read More.",
        "Privacy Policy",
        "terms of users",
        "!!",
        "#*#",
        'so.")',
        "。",
        "\t",
    ]

    def make_line() -> str:
        candidates = [
            *fragments,
            junk(rng, 8),
            *(prose(rng, size) for size in (2, 5, 10, 10, 20, 30)),
        ]
        return " ".join(rng.choices(candidates, k=rng.randint(0, 5)))

    pages = [[make_line() for _ in range(rng.randint(1, 6))] for _ in range(400)]
    actual = values(
        apply_rules(documents(spark, map("\n".join, pages))),
        "doc_id",
        "base_failed",
        "clean_text",
        "kept",
    )
    for lines, (_, base_failed, clean_text, kept) in zip(pages, actual, strict=True):
        prose_lines = list(filter(is_prose, lines))
        assert clean_text == "\n".join(prose_lines)
        assert kept == (
            not base_failed and 2 * len("".join(prose_lines)) >= len("".join(lines))
        )
    assert {kept for _, base_failed, _, kept in actual if not base_failed} == {
        False,
        True,
    }


def test_drops_document_when_cleaning_removes_more_than_half_its_text(spark):
    valid_text = prose(Random(6), 30)
    texts = [
        f"{'x' * len(valid_text)}\n\n{valid_text}",
        f"{'x' * (len(valid_text) + 1)}\n{valid_text}",
        f"Menu\n{valid_text}\nWe use cookies.",
    ]
    assert values(
        apply_rules(documents(spark, texts)),
        "doc_id",
        "clean_text",
        "lost_chars",
        "kept",
    ) == [
        (0, f"\n{valid_text}", len(valid_text), True),
        (1, valid_text, len(valid_text) + 1, False),
        (2, valid_text, 19, True),
    ]


def test_preserves_prose_and_drops_junk_at_any_length(spark):
    rng = Random(7)
    valid_texts = [prose(rng, size) for size in (20, 300, 200_000)]
    invalid_texts = [
        *(junk(rng, 200) for _ in range(12)),
        "again and " * 100_000 + "again.",
    ]
    assert (
        column(clean_documents(documents(spark, valid_texts + invalid_texts)), "text")
        == valid_texts
    )


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    valid_text = prose(Random(8), 30)
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": f"Home\n{valid_text}"} for doc_id in (1, 1, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("KEPT", "clean_text", "doc", "a.b")}
    )
    assert values(apply_rules(docs), "doc_id", "kept", "doc") == [
        (doc_id, True, "old") for doc_id in (None, 1, 1)
    ]
    cleaned = clean_documents(docs)
    assert cleaned.dtypes == docs.dtypes
    assert (
        values(cleaned, "text", "n_chars", "KEPT", "clean_text")
        == [(valid_text, len(valid_text), "old", "old")] * 3
    )
