"""Synthetic test texts and helpers for validating results against the sample corpus."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from curul.definitions import read_sql

# Column names that the operators use internally, plus some that require quoting in Spark.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "block",
    "place",
    "node",
    "vector",
    "shape",
    "identity",
    "run",
    "carried_0",
    "a.b",
    "x y",
)


def prose(seed: int, words: int) -> str:
    """Generate seeded random text that shares no word 5-grams with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstñé", k=rng.randint(2, 8))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_checking_passthrough(df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that the result is non-empty and all conflicting columns passed through unchanged."""
    records = collect_records(df)
    assert records and all(
        record[name] == name for record in records for name in CONFLICTING_COLUMNS
    )
    return records


def read_sample_records(source: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source, f"{table_name}.parquet")).to_pylist()


def run_llm_sql_file(query_name: str, source: str) -> list[tuple]:
    """Run an `llm` SQL file in DuckDB against the Parquet tables in `source` and return the rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in Path(source).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(read_sql(f"llm/{query_name}.sql")).fetchall()
