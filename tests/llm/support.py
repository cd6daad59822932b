"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "count",
        "digest",
        "key",
        "key_0",
        "line",
        "n_tokens",
        "place",
        "position",
        "rank",
    ),
    *(
        "row",
        "score",
        "section",
        "size",
        "start",
        "step",
        "steps",
        "_route",
        "odd.name",
    ),
)

# Edge cases for word splitters and tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "we'll've they're  'll\n're it's   done.\n\n\nNext  ",
    "a   b  　 c\x85 \n d\x1c \x1f e᠎  f     g   h",
    "<|endoftext|> x <|endoftext|><|endoftext|>.<|endof text|>  <|endoftext|>\n",
    "naïve À Ș 日本語のテキスト 🙂🙂 é \x00 12345678 3.14 ----------------------------------------",
    "a" * 300 + " " * 70 + "ab" * 90,
]


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: dict | list) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by df's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def write_corpus(data_dir: Path, **tables: list) -> str:
    """Write every corpus table as Parquet. Tables not provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), data_dir / "embeddings.parquet")
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    connection = duckdb.connect()
    for name in (*TABLES, "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(statement).to_arrow_table()


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
