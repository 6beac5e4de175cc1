"""Group the spelling variants in a corpus by canonical form, using Bloom filters to prune candidate edits.

The edits of each vocabulary word are generated map-side as hashes and probed against broadcast Bloom filters of the
vocabulary (see ``bloom``). Nearly all edits are not words and are discarded at this stage. Only the filter hits are
shuffled for an exact join with the vocabulary, which removes the false positives.

Edit distance is symmetric, so only half of the edits are needed: an insertion is found as a deletion from the other
word, and a letter is only substituted with higher code points.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    lengths_to_offsets,
    segment_ids,
    to_byte_buffer,
)
from candlemill.llm.bloom import FilterPart, build_filter_parts, shard_for_length
from candlemill.llm.columns import sanitize_text, extract_words
from candlemill.llm.runtime import prepare_workers
from candlemill.schemas import LONG, STRING, build_schema
from candlemill.session import materialize, create_empty_df, repartition_for_compute

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# A candidate edit: replacing the character at ``place`` in word ``id`` with ``letter`` (empty for a deletion) may
# produce the word whose key is ``edited_key``.
_CANDIDATE_EDIT_SCHEMA = build_schema(
    id=LONG, place=LONG, letter=STRING, edited_key=LONG
)
_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return one (doc_id, word) row per match of ``pattern`` in each full text, with ASCII letters lowercased.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are each counted. Null ids
    are preserved, and other columns are ignored.
    """
    raw_word = F.col("run")
    # Fast path: most words are pure ASCII, where the much faster ``lower`` only affects A-Z.
    lowercased = F.when(
        F.octet_length(raw_word) == F.length(raw_word), F.lower(raw_word)
    ).otherwise(F.translate(raw_word, string.ascii_uppercase, string.ascii_lowercase))
    matches = docs.select(
        "doc_id", F.explode(extract_words(sanitize_text(), pattern)).alias("run")
    )
    return matches.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    **bloom_options: int,
) -> DataFrame:
    """Count the occurrences of each ``word`` and map it to its canonical form.

    The vocabulary contains the words with at least ``min_length`` code points and ``min_count`` occurrences. Columns:

    - word, n: the word and its occurrence count.
    - n_near: the number of neighbours at edit distance 1 (one inserted, deleted or substituted code point).
    - form, form_n: the most frequent neighbour and its count, or null unless it is at least ``min_ratio`` times as
      frequent as the word. Ties are broken by code point order.
    - root: the last word in the chain of forms, or the word itself if it has no form.

    Null words and other columns are ignored, and empty input gives empty output. Counts are aggregated map-side, so a
    frequent word shuffles only one row per task. ``bloom_options`` are passed to ``find_single_edit_pairs``.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = index_words(counts.filter(F.col("n") >= min_count))
    neighbours = find_single_edit_pairs(vocabulary, **bloom_options).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, form, form_n)"
    )
    best_neighbour = F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best")
    parent = F.when(F.col("best.form_n") >= F.col("n") * min_ratio, F.col("best"))
    forms = materialize(
        vocabulary.join(
            neighbours.groupBy("word").agg(
                F.count("*").alias("n_near"), best_neighbour
            ),
            "word",
            "left",
        ).select(
            "word",
            parent.form.alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            parent.form_n.alias("form_n"),
        )
    )
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def index_words(counts: DataFrame) -> DataFrame:
    """Add an id, length and Bloom filter key to (word, n) rows of distinct words, and materialize the result."""
    prepare_workers(counts.sparkSession)

    @F.arrow_udf("long")
    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(EditHasher(words).keys().view(np.int64))

    index_columns = {
        "id": F.monotonically_increasing_id(),
        "length": F.length("word"),
        "key": hash_words("word"),
    }
    return materialize(counts.select("word", "n").withColumns(index_columns))


def find_single_edit_pairs(vocabulary: DataFrame, **bloom_options: int) -> DataFrame:
    """Return one (word, n, other, other_n) row per pair at edit distance 1 in the output of ``index_words``.

    A word has at most as many neighbours as edits, so the join keys are not skewed. ``bloom_options`` are passed to
    ``find_candidate_edits`` and do not affect the result.
    """
    target_words = vocabulary.selectExpr(
        "key AS edited_key", "word AS other", "n AS other_n"
    )
    return (
        find_candidate_edits(vocabulary, **bloom_options)
        .join(target_words, "edited_key")
        .join(vocabulary, "id")
        .filter(
            F.overlay("word", "letter", F.col("place").cast("int") + 1, 1)
            == F.col("other")
        )
        .select("word", "n", "other", "other_n")
    )


def find_candidate_edits(
    vocabulary: DataFrame, bits_per_word: int = 32, max_filter_bytes: int = 16 << 20
) -> DataFrame:
    """Return the edits of an ``index_words`` vocabulary that pass the Bloom filters.

    There are no false negatives, and the false positive rate is about 1 in 3,000. Filters larger than
    ``max_filter_bytes`` are broadcast one part at a time, each probed only by the words in its length range.
    """
    letters = vocabulary.select(
        F.explode(F.array_distinct(F.split("word", ""))).alias("letter")
    ).distinct()
    alphabet = sorted(letter for letter, in letters.collect() if letter)
    candidates = [
        _probe_bloom_filter(vocabulary, part, alphabet)
        for part in build_filter_parts(vocabulary, bits_per_word, max_filter_bytes)
    ]
    return reduce(
        DataFrame.union,
        candidates,
        create_empty_df(vocabulary.sparkSession, _CANDIDATE_EDIT_SCHEMA),
    )


class EditHasher:
    """Polynomial hashes over the code points of a batch of words, giving the key of any edit in constant time."""

    def __init__(self, words: pa.Array):
        self._lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self._letters = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(self._lengths)
        self.words = segment_ids(self._lengths)
        self.places = np.arange(offsets[-1]) - offsets[self.words]
        self._weights = np.cumprod(
            np.full(self._lengths.max(initial=0), GOLDEN_RATIO_64)
        )[self.places]
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self._weights * self._letters)]
        )
        self._sums = np.diff(prefix_sums[offsets])
        self._before = prefix_sums[:-1] - prefix_sums[offsets[self.words]]
        self._after = prefix_sums[offsets[self.words + 1]] - prefix_sums[1:]

    def keys(self) -> np.ndarray:
        return _keys(self._sums, self._lengths)

    def edits(self, letter: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the character indices, new lengths and new keys for substituting ``letter`` (deleting if empty)."""
        if letter:
            indices = np.flatnonzero(self._letters < ord(letter))
            suffix_hashes = (
                self._weights[indices] * np.uint64(ord(letter)) + self._after[indices]
            )
        else:
            # Deleting any letter in a run of identical letters gives the same word, so only delete the first.
            indices = np.flatnonzero(
                (self.places == 0) | (self._letters != np.roll(self._letters, 1))
            )
            suffix_hashes = self._after[indices] * _HASH_BASE_INVERSE
        lengths = self._lengths[self.words[indices]] + len(letter) - 1
        return indices, lengths, _keys(self._before[indices] + suffix_hashes, lengths)


def _keys(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return combine_hashes(
        combine_hashes(sums, GOLDEN_RATIO_64), lengths.view(np.uint64)
    )


def _probe_bloom_filter(
    vocabulary: DataFrame, part: FilterPart, alphabet: Sequence[str]
) -> DataFrame:
    broadcast_filter = vocabulary.sparkSession.sparkContext.broadcast(part)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hasher = EditHasher(batch["word"])
            ids = batch["id"].to_numpy()
            for letter in ("", *alphabet):
                indices, lengths, keys = hasher.edits(letter)
                hits = broadcast_filter.value.may_hold(lengths, keys)
                if len(indices := indices[hits]):
                    edit_columns = (
                        ids[hasher.words[indices]],
                        hasher.places[indices],
                        pa.repeat(letter, len(indices)),
                    )
                    yield pa.record_batch(
                        [*edit_columns, keys[hits].view(np.int64)],
                        _CANDIDATE_EDIT_SCHEMA.names,
                    )

    min_shard, max_shard = part.shards
    probe_words = vocabulary.filter(
        shard_for_length(F.col("length")).between(min_shard, max_shard + 1)
    ).select("id", "word")
    candidates = materialize(
        repartition_for_compute(probe_words, "id").mapInArrow(
            probe_batches, _CANDIDATE_EDIT_SCHEMA
        )
    )
    broadcast_filter.destroy()
    return candidates


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the root of each word that has a form by pointer jumping, doubling the hops covered in each iteration."""
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialize(links.join(links.toDF("root", "onward"), "root", "left"))
        if joined.filter("onward IS NOT NULL").isEmpty():
            return links
        links = joined.selectExpr("word", "coalesce(onward, root) AS root")
