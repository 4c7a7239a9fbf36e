"""Test corpus builders and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import DUCKDB_TYPES, assert_same_rows, values

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def make_document_table(rows: Iterable[dict | str | None]) -> pa.Table:
    """Build a document table from texts or partial rows; `doc_id` defaults to the row index."""
    partial_rows = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {
            "doc_id": i,
            "lang": "en",
            "source": "web",
            "n_chars": len(row.get("text") or ""),
        }
        | row
        for i, row in enumerate(partial_rows)
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], dtype: str = "double"
) -> DataFrame:
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.type_for_alias(dtype))}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in names})


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_random_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` space-separated synthetic words."""
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "so", "ti", "ve", "zu"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_same_rows(values(df), expected.fetchall())
