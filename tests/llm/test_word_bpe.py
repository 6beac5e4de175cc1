"""Tests for BPE based on a pair occurrence index, with the ``tokenizers`` library as the reference."""

import hashlib
import time
from array import array
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from candlemill.llm import queries, word_bpe
from tests.llm.corpus import documents, make_documents, prose, table, write_tables
from tests.llm.test_tokens import make_edge_case_texts
from tests.support import executed_plan, values

# Synthetic inputs: added tokens (including truncated and wrong-case variants), and text that
# normalization composes, decomposes or leaves unchanged.
TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>b <|startoftext|><|endoftext|≯",
    "<|ENDOFTEXT|> <|endoftext <|<|endoftext|>|>",
    "é e ́ 각 Å",
    "ΟΔΟΣ Σ İ",
    "a b c​d᠎e",
    "word</w> IT'S 1234",
]


@pytest.fixture(scope="module")
def path() -> str:
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


def encode_batches(tokenizer_json: bytes, *batches: list[str]) -> list[list[int]]:
    arrays = word_bpe.Encoder(tokenizer_json).encode_partition(
        pa.array(batch, pa.string()) for batch in batches
    )
    return [ids for array in arrays for ids in array.to_pylist()]


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_ids_and_decoded_text_match_reference(spark, tmp_path, path):
    texts = [*make_edge_case_texts(), *TOKENIZER_EDGE_CASES]
    tokenizer = Tokenizer.from_file(path)
    result_df = queries.word_bpe_round_trip(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    assert values(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in enumerate(reference_token_ids(tokenizer, texts))
    ]


def test_chunked_partition_encoding_matches_reference(path, monkeypatch):
    rng = Random(24)
    batches = [
        [],
        ["", " "],
        TOKENIZER_EDGE_CASES,
        *([prose(rng, 80) for _ in range(5)] for _ in range(8)),
    ]
    monkeypatch.setattr(word_bpe, "HELD_BYTES", 9000)
    monkeypatch.setattr(word_bpe, "INDEX_BYTES", 100)
    texts = [text for batch in batches for text in batch]
    assert encode_batches(Path(path).read_bytes(), *batches) == reference_token_ids(
        Tokenizer.from_file(path), texts
    )


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_merges_match_reference_even_when_creating_higher_priority_pairs(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        if (pair := tuple(rng.choices(tokens, k=2))) not in merges and len(
            "".join(pair)
        ) < 6:
            merges.append(pair)
            tokens.append("".join(pair))
    rng.shuffle(merges)
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))},
            merges,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = ["".join(rng.choices("aaabbb? ", k=60)) for _ in range(100)]
    assert encode_batches(tokenizer.to_str().encode(), texts) == reference_token_ids(
        tokenizer, texts
    )


def test_very_long_word_encodes_in_subquadratic_time(path):
    texts = ["ha" * 200_000, "!" * 300_001]
    start = time.process_time()
    assert encode_batches(Path(path).read_bytes(), texts) == reference_token_ids(
        Tokenizer.from_file(path), texts
    )
    assert time.process_time() - start < 30


def test_handles_duplicate_rows_null_ids_column_name_collisions_and_unknown_token_ids(
    spark, path
):
    docs_df = table(
        spark,
        "documents",
        [{"doc_id": doc_id, "text": "The  end"} for doc_id in (1, 1, None)],
    )
    docs_df = docs_df.withColumns({"token_ids": F.lit("old"), "decoded": F.lit(0)})
    decoded_df = word_bpe.decode(word_bpe.encode(docs_df, path), path)
    assert decoded_df.columns == docs_df.columns and "Exchange" not in executed_plan(
        decoded_df
    )
    assert values(decoded_df, "doc_id", "decoded") == [
        (doc_id, "the</w> end</w>") for doc_id in (None, 1, 1)
    ]
    edge_cases_df = spark.sql(
        "VALUES (array(0, NULL, -1, 99999, 49407)), (array()), (NULL) AS given(token_ids)"
    )
    assert values(word_bpe.decode(edge_cases_df, path), "decoded") == [
        None,
        "",
        "! <|endoftext|>",
    ]


def test_rejects_tokenizer_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="drops white space"):
        word_bpe.encode(
            documents(spark, ["a"]),
            queries.resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        )


def test_batched_merges_match_sequential_merges(monkeypatch):
    rng = Random(41)
    for _ in range(200):
        # Shuffle synthetic merge rules to cover self-overlapping pairs, and pairs that take priority
        # over the merges that produce their tokens.
        rules = [
            ((rng.randrange(token), rng.randrange(token)), token)
            for token in range(3, 12)
        ]
        rng.shuffle(rules)
        merges = word_bpe.MergeTable(
            {pair: rank for rank, (pair, _) in enumerate(rules)},
            [token for _, token in rules],
        )
        tokens = [
            word_bpe.BORDER,
            *rng.choices([0, 1, 2] * 3 + [word_bpe.BORDER], k=200),
            word_bpe.BORDER,
        ]
        results = []
        for batch_threshold in (1, 10**9):
            monkeypatch.setattr(word_bpe, "_MANY_PLACES", batch_threshold)
            results.append(word_bpe.merge_pairs(array("i", tokens), merges).tolist())
        assert results[0] == results[1]
