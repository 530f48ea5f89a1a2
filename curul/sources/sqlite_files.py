"""Read tables from SQLite files, the format in which scrapers deliver candidates, bills and roll calls."""

import sqlite3
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 5_000
RECORD_SCHEMA = "file_id bigint, part string, number bigint, cells array<string>, storage array<string>, fault string"


def read_sqlite_records(
    files_df: DataFrame, tables_by_layout: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Read records from SQLite databases given as (file ID, layout, bytes) rows. Each task opens its own databases.

    ``tables_by_layout`` lists the tables and columns to read. Each output row has the table name (``part``), its row
    ``number`` in rowid order, its ``cells`` as text and their ``storage`` classes. Missing tables yield no rows and
    missing columns are null. The output for a corrupt file ends with an error row with only ``file_id`` and ``fault``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def scan_table(
        conn: sqlite3.Connection, table: str, columns: Sequence[str]
    ) -> Iterator[list[dict]]:
        columns_sql = "SELECT lower(c.name) FROM sqlite_master t, pragma_table_xinfo(t.name) c WHERE t.type = 'table'"
        existing_cols = {
            name
            for (name,) in conn.execute(f"{columns_sql} AND lower(t.name) = ?", [table])
        }
        col_exprs = [
            f'"{name}"' if name in existing_cols else "NULL" for name in columns
        ]
        text_exprs = (
            f"iif(typeof({expr}) = 'real', printf('%!.17g', {expr}), {expr} || '')"
            for expr in col_exprs
        )
        select_list = ", ".join(
            [
                *text_exprs,
                *(f"typeof({expr})" for expr in col_exprs),
                "row_number() OVER ()",
            ]
        )
        cursor = conn.execute(
            f'SELECT {select_list} FROM "{table}" NOT INDEXED'
            if existing_cols
            else "SELECT 1 WHERE 0"
        )
        while rows := cursor.fetchmany(ROWS_PER_BATCH):
            num_cols = len(columns)
            yield [
                {
                    "part": table,
                    "cells": row[:num_cols],
                    "storage": row[num_cols:-1],
                    "number": row[-1],
                }
                for row in rows
            ]

    def read_database(layout: str, content: bytes) -> Iterator[list[dict]]:
        try:
            with closing(sqlite3.connect(":memory:")) as conn:
                # Header bytes 18 and 19 may enable WAL mode, which in-memory databases do not support.
                conn.deserialize(
                    content[:18] + content[18:20].replace(b"\2", b"\1") + content[20:]
                )
                size_cursor = conn.execute(
                    "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
                )
                integrity_result = conn.execute("PRAGMA integrity_check").fetchone()
                if size_cursor.fetchone()[0] > len(content) or integrity_result != (
                    "ok",
                ):
                    raise sqlite3.DatabaseError("the database is damaged")
                for table, columns in tables_by_layout[layout].items():
                    yield from scan_table(conn, table, columns)
        except (sqlite3.DatabaseError, UnicodeDecodeError) as error:
            yield [{"fault": str(error)}]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, layout, content in zip(*batch.columns):
                file_metadata = {"file_id": file_id.as_py()}
                for rows in read_database(layout.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist(
                        [row | file_metadata for row in rows], arrow_schema
                    )

    return files_df.mapInArrow(read_partition, RECORD_SCHEMA)
