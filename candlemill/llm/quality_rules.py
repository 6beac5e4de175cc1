"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text as a result.

Everything is computed per row with built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import WORD, let, total, sanitize_text, extract_words

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_NOISE = r"[#*$%&<>{}!?=~^_]{2,}"
# Delimiters between menu items.
_SEPARATORS = ("|", "•", "·", "›", " > ", " » ", " / ")

# Common navigation labels and boilerplate phrases on web pages.
NAVIGATION_WORDS = (
    "home",
    "menu",
    "search",
    "about",
    "about us",
    "contact",
    "contact us",
    "login",
    "log in",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class Rules:
    """Thresholds for the quality rules. A value exactly at a threshold passes."""

    # A line is navigation if it has at least ``min_separators`` and fewer than ``min_item_words`` words per separator.
    min_separators: int = 2
    min_item_words: int = 5
    navigation_words: tuple[str, ...] = NAVIGATION_WORDS
    # A short line containing one of these phrases is boilerplate. Longer paragraphs may merely mention the phrase.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_paragraph_chars: int = 200
    # A line fails the punctuation rule if it has no sentence terminator, or if symbol runs exceed this percentage.
    max_noise_percent: int = 10
    # Maximum percentage of a document's characters that line filtering may remove.
    max_lost_percent: int = 50
    # Base rules, evaluated on the original text.
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def apply_rules(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and filter result.

    - Metrics of the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
      (lines with a word that duplicate an earlier line) and ``n_repeat_words`` (words in repeated n-grams).
    - ``clean_text`` omits failed lines but keeps blank ones. ``n_navigation_lines``, ``n_boilerplate_lines`` and
      ``n_punctuation_lines`` count failed lines by the first rule they violate; ``lost_chars`` is their total length.
    - ``base_failed`` is true if the text is too short or too repetitive. ``kept`` is true if it is neither and cleaning
      doesn't remove too much of it.

    Null and empty texts have all counts 0 and aren't kept, and long texts are not truncated. All rows, including
    duplicates, are returned with their other columns; existing columns with the names above are replaced. Empty input
    produces an empty result.
    """
    metrics = let(sanitize_text(), lambda text: _compute_quality_metrics(text, rules))
    metric_names = docs.select(metrics.alias("report")).schema["report"].dataType.names
    passthrough_cols = [
        docs[f"`{name}`"] for name in docs.columns if name.lower() not in metric_names
    ]
    # Emit the metrics through a generator so they are computed once, however many filters and columns use them.
    return docs.select(*passthrough_cols, F.inline(F.array(metrics)))


def clean_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return the documents that pass ``apply_rules`` with their input columns, updating ``text`` and any ``n_chars``."""
    metrics = let(sanitize_text(), lambda text: _compute_quality_metrics(text, rules))
    valid_docs = docs.select(
        F.struct("*").alias("doc"), F.inline(F.array(metrics))
    ).filter("kept")
    cleaned = F.col("doc").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", F.length("clean_text").cast("long"))
    return valid_docs.select(cleaned.alias("doc")).select("doc.*")


def first_violated_rule(line: Column, rules: Rules = Rules()) -> Column:
    """Return the first rule a line violates: navigation, boilerplate or punctuation. Null for prose and blank lines."""
    # Check substrings first so that most lines skip the much slower regex.
    is_menu = reduce(or_, map(line.contains, _SEPARATORS)) & let(
        F.regexp_count(line, F.lit(_alternation_pattern(_SEPARATORS))),
        lambda num_separators: (num_separators >= rules.min_separators)
        & (F.size(extract_words(line)) < num_separators * rules.min_item_words),
    )
    is_nav_link = line.rlike(
        rf"(?i)\A[\s\p{{Punct}}]*+{_alternation_pattern(rules.navigation_words)}[\s\p{{Punct}}]*+\z"
    )
    is_short = F.length(line) < rules.min_paragraph_chars
    has_boilerplate = line.rlike(
        rf"(?i)\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    noise_chars = F.length(F.array_join(extract_words(line, _NOISE), ""))
    return (
        F.when(~line.rlike(WORD), None)
        .when(is_menu | (is_short & is_nav_link), "navigation")
        .when(is_short & has_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END)
            | _exceeds_percent(noise_chars, rules.max_noise_percent, F.length(line)),
            "punctuation",
        )
    )


def count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (F.get(sorted_ngrams, index - 1).run == ngram.run) | (
                F.get(sorted_ngrams, index + 1).run == ngram.run
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            F.transform(
                duplicate_starts,
                lambda start, index: F.least(
                    F.lit(ngram_size), F.get(duplicate_starts, index + 1) - start
                ),
            )
        )

    def make_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("run"),
            start.alias("start"),
        )

    # Distinct hashes guarantee distinct n-grams, so most texts can skip the sort.
    hashes = _ngram_hashes(words, ngram_size)
    may_repeat = (F.size(words) > ngram_size) & (
        F.size(F.array_distinct(hashes)) <= F.size(words) - ngram_size
    )
    n_repeat_words = let(
        let(F.sort_array(F.transform(starts, make_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(may_repeat, n_repeat_words).otherwise(0)


def _ngram_hashes(words: Column, ngram_size: int) -> Column:
    """Hash each n-gram by recursively combining the hashes of its halves, so each word is hashed only once."""
    if ngram_size == 1:
        return F.transform(words, lambda word: F.crc32(word.cast("binary")))
    step = ngram_size // 2

    def combine_halves(half_hashes: Column) -> Column:
        num_ngrams = F.size(half_hashes) - step
        left = F.slice(half_hashes, 1, num_ngrams)
        right = F.slice(half_hashes, step + 1, num_ngrams)
        return F.zip_with(
            left, right, lambda head, tail: F.shiftleft(head, 4 * step).bitwiseXOR(tail)
        )

    return let(_ngram_hashes(words, ngram_size - step), combine_halves)


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _exceeds_percent(numerator: Column, percent: int, denominator: Column) -> Column:
    return numerator.cast("long") * 100 > denominator.cast("long") * percent


def _classify_lines(text: Column, rules: Rules) -> Column:
    lines = F.split(text, "\n")
    return F.transform(
        lines,
        lambda line: F.struct(
            line.alias("line"), first_violated_rule(line, rules).alias("rule")
        ),
    )


def _compute_quality_metrics(text: Column, rules: Rules) -> Column:
    def build_report(lines: Column, words: Column, n_repeat_words: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return F.size(F.filter(lines, lambda entry: entry.rule == rule))

        non_blank_lines = F.filter(lines.line, lambda line: line.rlike(WORD))
        lost_chars = F.length(
            F.concat_ws("", F.filter(lines, lambda entry: entry.rule.isNotNull()).line)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda values: F.size(values) - F.size(F.array_distinct(values)),
            ),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{rule}_lines": count_violations(rule)
                for rule in ("navigation", "boilerplate", "punctuation")
            },
            "lost_chars": lost_chars,
        }
        base_failed = (F.size(words) < rules.min_words) | _exceeds_percent(
            n_repeat_words, rules.max_repeat_percent, F.size(words)
        )
        exceeds_loss_limit = _exceeds_percent(
            lost_chars, rules.max_lost_percent, F.length(text) - F.size(lines) + 1
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.concat_ws(
                "\n", F.filter(lines, lambda entry: entry.rule.isNull()).line
            ).alias("clean_text"),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_loss_limit).alias("kept"),
        )

    def compute_metrics(lines: Column, words: Column) -> Column:
        return let(
            count_repeated_words(words, rules.window_words),
            lambda n_repeat_words: build_report(lines, words, n_repeat_words),
        )

    return let(
        _classify_lines(text, rules),
        lambda lines: let(
            extract_words(text), lambda words: compute_metrics(lines, words)
        ),
    )
