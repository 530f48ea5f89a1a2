"""Helpers for writing small input folders for tests."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curul.sources.raw import SCHEMAS

# Defaults for the columns that the sources always populate.
DEFAULTS = {"fuente": "congreso", "recibido": datetime(2022, 1, 1)}


def write_raw_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows of a raw table as one Parquet file. Omitted columns without a default are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist([{**DEFAULTS, **row} for row in rows], schema), path
    )


def write_raw_folder(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write every raw table to ``folder``. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_raw_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Build rows for :func:`write_raw_folder` from space-separated column names and tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_sheet_rows(workbook: str, sheet: str, *rows: Sequence[str]) -> list[dict]:
    """Build the ``hoja_fila`` rows for a sheet. The first row is the header."""
    return [
        {"libro": workbook, "hoja": sheet, "fila": number, "celdas": list(row)}
        for number, row in enumerate(rows, 1)
    ]
