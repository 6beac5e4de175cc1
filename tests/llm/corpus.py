"""Synthetic texts and tables for the corpus tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, collect_rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Edge cases: no words, unusual whitespace, non-ASCII casing, and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "a",
    "\x00",
    "a\x1cb\x85c\xa0d e　f",
    "İSTANBUL ẞ K É",
    "😀😀 𝒳 é",
    "日本語のテキスト。",
    "it's they'LL we'd've ''s !'s ' s 'r",
    "trailing  \n",
    "x" * 3000,
    "12 ½ ٣4",
]

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zé",
    "an",
    "er",
    "th",
    "ing",
]


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    """Generate ``count`` words as ten-word sentences, three sentences per line."""
    tokens = words(random, count)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(random: Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol spam, a navigation menu or a few repeated words."""
    tokens = words(random, count)
    return random.choice(
        [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " ".join(word + random.choice("#*$") * 3 for word in tokens),
            " | ".join(tokens),
            " ".join(word for word in tokens[:4] for _ in range(count // 4)),
        ]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(records), SCHEMAS[name]))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", make_documents(texts))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as three Parquet files and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = list(tables.get(name, []))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(records[part::3], schema),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect a column's values sorted by ``order_by``, nulls first."""
    return (
        df.select(order_by, name)
        .toArrow()
        .sort_by(order_by, null_placement="at_start")[name]
        .to_pylist()
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet/*.parquet'"
            )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
        assert_same_rows(collect_rows(df.select(*result.columns)), expected)


def smallest_linked(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, by brute force."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_execution(df: DataFrame) -> bool:
    return bool(
        re.search(
            "EvalPython|InPandas|InArrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
