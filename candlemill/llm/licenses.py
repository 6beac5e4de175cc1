"""Detect license texts by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. Each hit votes for a diagonal:
its document position minus its template position. An exact copy of a template puts all its votes on one diagonal, and
each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore merged into
bands, and each candidate with enough votes is verified by word-level edit distance. Each vote carries the context words
around its diagonal for this check, so full texts are never shuffled.

Span boundaries are not fixed in advance. A match within the edit limit preserves at least one template n-gram, so it
contains a hit that serves as an anchor. The best boundary on each side of the anchor can be found independently.
"""

from __future__ import annotations

import json
import re
import string
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from candlemill.llm.columns import document_key, let, sanitize_text, extract_words
from candlemill.llm.license_templates import BASE_PHRASES, TEMPLATES, Template

# Runs of ASCII alphanumerics and non-ASCII characters. Java matches listed characters much faster than ranges.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Limit the total template words per scan, because the templates are broadcast.
MAX_TEMPLATE_WORDS = 1 << 18

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Encode each template word as one character from this code point up, so that ``levenshtein`` counts word edits.
_FIRST_WORD_CODE_POINT = 0x10000
_UNKNOWN_WORD_CHAR = chr(_FIRST_WORD_CODE_POINT - 1)
_GRAM_SCHEMA = "template int, template_place int, run array<string>"
_TEMPLATE_SCHEMA = (
    "template int, name string, label string, variant string, length int, max_edits int, min_votes int, "
    "letters map<string, string>, spelling string"
)


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return one row per template match in each text. Matching is case-insensitive for ASCII letters.

    Columns: doc_id, name, label, variant, first_word and end_word (zero-based, end exclusive), similarity (1 minus
    edits per template word) and passage (the matched words). Matches of different templates may overlap. Null and empty
    texts have no matches, duplicate rows count once, and other columns are ignored. Raises ValueError if a template has
    no words, or if the templates total more than ``MAX_TEMPLATE_WORDS`` words.
    """
    return (
        _match_templates(docs, templates, gram_words)
        .select(F.col("doc.id").alias("doc_id"), "*")
        .drop("doc")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    base: Sequence[Template] = BASE_PHRASES,
    gram_words: int = 3,
) -> DataFrame:
    """Summarize the ``find_license_spans`` matches for each document.

    Columns: doc_id and n_words; for matches of the ``base`` templates, n_base (their count), first_word and last_word
    (their minimum and maximum start positions) and base_labels; for all matches, labels and score (the highest
    similarity); and variants (those of the full notices, keeping the best matches where several overlap). Lists are
    deduplicated, sorted and comma-separated.

    Documents without a match, including null and empty texts, get null positions, empty labels and a score of 0. Each
    input row produces one output row, even if it is a duplicate or has a null id. Very long texts are scanned in full,
    in linear time. Other columns are ignored, and empty input produces empty output.
    """
    is_base = F.col("name").isin([template.name for template in base])

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    match_summaries = (
        _with_best_variants(
            _match_templates(docs, list(dict.fromkeys([*base, *templates])), gram_words)
        )
        .groupBy("doc")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
            concat_distinct(F.col("label")).alias("labels"),
            F.max("similarity").alias("score"),
            concat_distinct(F.col("variant")).alias("variants"),
        )
    )
    n_words = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long")
    word_counts = docs.select(
        document_key("text").alias("doc"), "doc_id", n_words.alias("n_words")
    )
    no_match_defaults = {
        "n_base": 0,
        "base_labels": "",
        "labels": "",
        "score": 0.0,
        "variants": "",
    }
    return (
        word_counts.join(match_summaries, "doc", "left")
        .drop("doc")
        .fillna(no_match_defaults)
    )


def _match_templates(
    docs: DataFrame, templates: Sequence[Template], gram_words: int
) -> DataFrame:
    template_metadata, ngrams, widths = _build_template_index(
        docs.sparkSession, templates, gram_words
    )
    hits = _rolling_hashes(docs, widths).join(ngrams, "hash")
    return _verify_candidates(
        _vote(hits.join(template_metadata, "template")).join(
            template_metadata, "template"
        )
    )


def _with_best_variants(spans: DataFrame) -> DataFrame:
    """Where full notices overlap, set ``variant`` to null for all but those with the highest similarity."""
    is_full_notice = F.col("variant").isNotNull()
    window = Window.partitionBy("doc").orderBy("first_word", "name")
    prev_end = F.max(F.when(is_full_notice, F.col("end_word"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_similarity = F.max(F.when(is_full_notice, F.col("similarity"))).over(
        Window.partitionBy("doc", "notice")
    )
    return (
        spans.withColumn(
            "is_next",
            is_full_notice & (F.col("first_word") + F.col("end_word") >= 2 * prev_end),
        )
        .withColumn("notice", F.count_if("is_next").over(window))
        .withColumn(
            "variant", F.when(F.col("similarity") == max_similarity, F.col("variant"))
        )
    )


def _unique_ngrams(words: list[str], width: int) -> list[tuple[int, tuple[str, ...]]]:
    """Return (position, n-gram) for n-grams that occur once. Repeated ones would also vote for false diagonals."""
    ngrams = [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
    occurrences = Counter(ngrams)
    return [
        (pos, ngram)
        for pos, ngram in enumerate(ngrams)
        if ngram and occurrences[ngram] == 1
    ]


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the template metadata, the hashed template n-grams and the distinct n-gram widths.

    A template shorter than ``k`` words is a single n-gram. A template uses n-grams of ``2 * k`` words if they still
    guarantee at least one vote, since ordinary text rarely matches them.
    """
    metadata_rows, ngram_rows = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD, template.text.translate(_ASCII_LOWERCASE_TABLE))
        max_edits = len(words) * template.max_edit_percent // 100
        # One edit invalidates at most n of the n-grams.
        width = (
            2 * k
            if len(_unique_ngrams(words, 2 * k)) > 2 * k * max_edits
            else min(k, len(words))
        )
        if not (
            template_ngrams := [
                (template_id, *entry) for entry in _unique_ngrams(words, width)
            ]
        ):
            raise ValueError(
                f"the template {template.name!r} has no run of {k} words that occurs once"
            )
        min_votes = max(1, len(template_ngrams) - width * max_edits)
        word_to_char = {
            word: chr(_FIRST_WORD_CODE_POINT + pos) for pos, word in enumerate(words)
        }
        encoded = "".join(map(word_to_char.get, words))
        names = template.name, template.label, template.variant
        metadata_rows.append(
            (
                template_id,
                *names,
                len(words),
                max_edits,
                min_votes,
                word_to_char,
                encoded,
            )
        )
        ngram_rows += template_ngrams
    if not 0 < sum(len(encoded) for *_, encoded in metadata_rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"a scan takes templates of 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    hashed = (
        _literal_table(spark, ngram_rows, _GRAM_SCHEMA)
        .withColumn("hash", F.xxhash64("run"))
        .drop("run")
    )
    return (
        _literal_table(spark, metadata_rows, _TEMPLATE_SCHEMA),
        hashed,
        sorted({len(ngram) for _, _, ngram in ngram_rows}),
    )


def _literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a broadcast table from a plan literal. ``createDataFrame`` would start Python workers to read the rows."""
    row_type = StructType.fromDDL(schema)
    records = F.lit(json.dumps([dict(zip(row_type.names, row)) for row in rows]))
    return F.broadcast(
        spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(records, ArrayType(row_type)))
        )
    )


def _rolling_hashes(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the n-gram of each width at each word position. The exploded rows exist only within the join's stage."""
    words, pos = F.col("words"), F.col("place")

    def hash_ngram(width: int) -> Column:
        return F.when(
            pos + width <= F.size(words),
            F.xxhash64(*(words[pos + offset] for offset in range(width))),
        )

    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        document_key("text").alias("doc"),
        extract_words(lowercased, WORD).alias("words"),
    )
    # The outer explode stops the optimizer from tokenizing each text a second time to filter out empty ones.
    exploded = tokenized.select("*", F.posexplode_outer(words).alias("place", "word"))
    return exploded.select(
        "doc", words, pos, F.explode(F.array(*map(hash_ngram, widths))).alias("hash")
    )


def _vote(hits: DataFrame) -> DataFrame:
    """Aggregate hits by diagonal: template positions (``places``), context (``nearby``) and ``votes`` per ``band``."""
    diagonal, length, max_edits = map(F.col, ("diagonal", "length", "max_edits"))
    # A match can deviate from its diagonal by at most max_edits words.
    start = F.greatest(diagonal - max_edits, F.lit(0))
    context = F.struct(
        start.alias("start"),
        F.slice("words", start + 1, length + 2 * max_edits).alias("words"),
    )
    window = Window.partitionBy("doc", "template").orderBy(diagonal)
    return (
        hits.withColumn("diagonal", F.col("place") - F.col("template_place"))
        .select(
            "doc",
            "template",
            max_edits,
            diagonal,
            "template_place",
            context.alias("nearby"),
        )
        .groupBy("doc", "template", max_edits, diagonal, "nearby")
        .agg(F.sort_array(F.collect_set("template_place")).alias("places"))
        .withColumn("apart", diagonal - F.lag(diagonal).over(window) > max_edits)
        .withColumn("band", F.count_if("apart").over(window))
        .withColumn(
            "votes",
            F.sum(F.size("places")).over(Window.partitionBy("doc", "template", "band")),
        )
        .drop("max_edits")
    )


def _verify_candidates(diagonals: DataFrame) -> DataFrame:
    """Return the best span of each band with enough votes, if it is within the template's edit limit."""
    positions, pattern, max_edits, best = map(
        F.col, ("places", "spelling", "max_edits", "best")
    )
    chars = F.transform(
        "nearby.words",
        lambda word: F.coalesce(F.col("letters")[word], F.lit(_UNKNOWN_WORD_CHAR)),
    )
    # Consecutive hits produce the same spans, so only the first is used as an anchor.
    anchors = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )

    def extend_anchor(text: Column, anchor: Column) -> Column:
        hit_pos = F.col("diagonal") + anchor - F.col("nearby.start")
        before = _best_prefix(
            F.reverse(F.left(text, hit_pos)),
            F.reverse(F.left(pattern, anchor)),
            max_edits,
        )
        after = _best_prefix(
            F.substr(text, hit_pos + 1), F.substr(pattern, anchor + 1), max_edits
        )
        return let(
            F.array(before, after),
            lambda sides: F.struct(
                F.coalesce(sides[0].edits + sides[1].edits, max_edits + 1).alias(
                    "edits"
                ),
                (sides[0].drift + sides[1].drift).alias("drift"),
                (F.col("nearby.start") + hit_pos - sides[0].size)
                .cast("long")
                .alias("first_word"),
                F.slice(
                    "nearby.words",
                    hit_pos - sides[0].size + 1,
                    sides[0].size + sides[1].size,
                ).alias("passage"),
            ),
        )

    spans = let(
        F.concat_ws("", chars),
        lambda text: F.transform(anchors, lambda anchor: extend_anchor(text, anchor)),
    )
    return (
        diagonals.filter("votes >= min_votes")
        .groupBy(
            "doc", "template", "band", "name", "label", "variant", "length", max_edits
        )
        .agg(F.min(F.array_min(spans)).alias("best"))
        .filter(best.edits <= max_edits)
        .select(
            *("doc", "name", "label", "variant", "best.first_word"),
            (best.first_word + F.size(best.passage)).alias("end_word"),
            (1 - best.edits / F.col("length")).alias("similarity"),
            F.concat_ws(" ", best.passage).alias("passage"),
        )
    )


def _best_prefix(text: Column, pattern: Column, max_edits: Column) -> Column:
    """Return ``edits`` and ``size`` for the prefix of ``text`` closest to ``pattern``, or null beyond ``max_edits``.

    Another prefix size can beat the baseline size only if their difference (``drift``) is less than the baseline's
    edit distance.
    """
    baseline_size = F.least(F.length(text), F.length(pattern))

    def edit_distance(size: Column, threshold: Column) -> Column:
        return F.call_function("levenshtein", F.left(text, size), pattern, threshold)

    def search_prefixes(baseline_edits: Column) -> Column:
        radius = F.when(baseline_edits >= 0, baseline_edits).otherwise(max_edits)
        sizes = F.sequence(
            F.greatest(baseline_size - radius, F.lit(0)),
            F.least(baseline_size + radius, F.length(text)),
        )
        candidates = F.transform(
            sizes,
            lambda size: F.struct(
                edit_distance(size, radius).alias("edits"),
                F.abs(size - baseline_size).alias("drift"),
                size.alias("size"),
            ),
        )
        return F.array_min(F.filter(candidates, lambda candidate: candidate.edits >= 0))

    return let(edit_distance(baseline_size, max_edits), search_prefixes)
