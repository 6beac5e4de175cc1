"""Test token counting and encoding against the reference tokenizer libraries."""

import hashlib
import time
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm import bpe, queries
from candlemill.llm.arrays import fingerprints
from candlemill.llm.pretokens import SPLIT_PATTERN
from candlemill.llm.token_counts import count_tokens, build_length_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    make_documents,
    prose,
    table,
    write_tables,
)
from tests.support import values

FRAGMENTS = [*" \n\t'sSdtmlrev1.é\xa0\x1c", "  ", "'ll", "'re", "the", "<|endoftext|>"]


def make_edge_case_texts() -> list[str | None]:
    rng = Random(1)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(2000)
    ]
    code_points = [
        chr(code) for code in range(0, 0x32500, 7) if not 0xD800 <= code <= 0xDFFF
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        "".join(f"a{char}1 {char}!" for char in code_points),
        prose(rng, 60_000),
    ]


def reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return queries.resolve_tokenizer_path(queries.ENCODING_RANKS)


@pytest.fixture(scope="module")
def ranks(ranks_path) -> dict[bytes, int]:
    return bpe.parse_ranks(Path(ranks_path).read_bytes())


def test_token_counts_match_reference_tokenizer(spark, tmp_path, tokenizer_path):
    texts = [*make_edge_case_texts(), " a" * 512, " a" * 513]
    reference = Tokenizer.from_file(tokenizer_path)
    counts = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    result = queries.token_counts(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    assert values(result, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (doc_id, len((text or "").encode()), count, count > 512)
        for doc_id, (text, count) in enumerate(zip(texts, counts))
    ]
    assert counts[-2:] == [512, 513]


def test_length_table_caches_top_pretokens_across_partitions_without_changing_counts(
    spark, tokenizer_path
):
    docs = documents(spark, [f" zqxj zqxj rare{'x' * i}" for i in range(40)])
    top_table = build_length_table(docs.repartition(20), tokenizer_path, entries=1)
    length = len(Tokenizer.from_file(tokenizer_path).encode(" zqxj"))
    assert top_table.get(fingerprints([b" zqxj", b" rare"])).tolist() == [length, 0]
    empty_table = build_length_table(docs.limit(0), tokenizer_path)
    cached, uncached = (
        column(count_tokens(docs, tokenizer_path, lookup), "n_tokens")
        for lookup in (top_table, empty_table)
    )
    assert cached == uncached


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, ["a"]), queries.resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path, ranks):
    texts = make_edge_case_texts()
    reference = reference_encoding(ranks)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    result = queries.bpe_round_trip(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    assert (
        values(result, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_merge_based_bpe_for_any_ranks(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert bpe.Encoder(ranks).encode_piece(text.encode()) == reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_long_pretoken_encodes_in_linear_time(ranks):
    texts = [
        "a" * 300_000,
        " " * 100_000,
        "".join(Random(2).choices("etaoin", k=200_000)),
    ]
    start = time.process_time()
    encoded = bpe.Encoder(ranks).encode_texts(pa.array(texts))
    assert time.process_time() - start < 20
    for ids, text in zip(encoded, texts):
        assert np.array_equal(
            ids.values, reference_encoding(ranks).encode_ordinary(text)
        )


def test_cache_overflow_does_not_change_token_ids(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 10)
    rng = Random(3)
    encoder = bpe.Encoder(ranks)
    reference = reference_encoding(ranks)
    for text in (prose(rng, 200) for _ in range(3)):
        assert encoder.encode_texts(pa.array([text])).to_pylist() == [
            reference.encode_ordinary(text)
        ]


def test_unknown_ids_decode_to_null(spark, ranks, ranks_path):
    ids = [
        None,
        [],
        [ranks[b"\xc3"]],
        [1, None],
        [-1],
        [1, len(ranks)],
        [ranks[b"a"], ranks[b" the"]],
    ]
    df = spark.createDataFrame(
        list(enumerate(ids)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert column(bpe.decode(df, ranks_path), "decoded") == [
        None,
        b"",
        b"\xc3",
        None,
        None,
        None,
        b"a the",
    ]


def test_ranks_must_cover_all_bytes(spark, tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="some byte"):
        bpe.encode(documents(spark, ["a"]), str(tmp_path / "few.tiktoken"))


def test_handles_duplicate_rows_null_ids_and_column_collisions(
    spark, tokenizer_path, ranks_path
):
    docs = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "a b"} for doc_id in (1, 1, None)],
    )
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("n_tokens", "token_ids", "decoded", "summary")}
    )
    result = bpe.decode(
        bpe.encode(count_tokens(docs, tokenizer_path), ranks_path), ranks_path
    )
    assert result.columns == docs.columns
    assert values(result, "doc_id", "n_tokens", "decoded", "summary") == [
        (doc_id, 2, b"a b", "old") for doc_id in (None, 1, 1)
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, ranks_path):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert column(bpe.decode(bpe.encode(docs, ranks_path), ranks_path), "decoded") == [
        "a�b".encode()
    ]
