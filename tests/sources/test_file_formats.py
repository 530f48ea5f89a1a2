"""Tests for the CSV and SQLite readers. The malformed records are synthetic."""

import sqlite3
from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from curul.sources.csv_files import parse_csv_records, load_csv, read_positional_csv
from curul.sources.sqlite_files import read_sqlite_records
from curul.sources.workbooks import Workbooks, column_names
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

SCHEMA = "id int, note string"


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_csv_reader_maps_fields_by_position_and_preserves_values(
    spark, tmp_path, line_end
):
    lines = ["note,id", "1,", '2,""', '3," a,""b""\\"', '4,"x\r\ny\nz"', ", ñ "]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    expected = [(1, None), (2, ""), (3, ' a,"b"\\'), (4, "x\r\ny\nz"), (None, " ñ ")]
    assert_rows(read_positional_csv(spark, str(tmp_path), SCHEMA), expected)


def test_load_csv_overwrites_or_appends(spark, tmp_path, warehouse):
    path = tmp_path / "a.csv"
    path.write_text("id,note\n1,a\n")
    for append, copies in ((True, 1), (True, 2), (False, 1)):
        assert_rows(
            load_csv(spark, str(path), SCHEMA, "note", warehouse.folder.path, append),
            [(1, "a")] * copies,
        )


@pytest.mark.parametrize("record", ["1", "1,a,b", "uno,a"])
def test_load_csv_raises_on_malformed_record(spark, tmp_path, warehouse, record):
    path = tmp_path / "a.csv"
    path.write_text(f"id,note\n{record}\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD|FAILED_READ_FILE"
    ):
        load_csv(spark, str(path), SCHEMA, "note", warehouse.folder.path)
    assert not warehouse.current()


def test_sqlite_reader_returns_storage_classes_and_flags_corrupt_files(frame):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute('CREATE TABLE "The Bills" (id INTEGER PRIMARY KEY, cost)')
        connection.executemany(
            'INSERT INTO "the bills" VALUES (?, ?)', [(9, None), (-5, 1.5), (0, "dos")]
        )
        content = connection.serialize()
    files = frame(
        "id bigint, layout string, content binary",
        [(1, "a", content), (2, "a", content[:-1])],
    )
    records = read_sqlite_records(
        files, {"a": {"the bills": ["cost", "absent"], "nothing_yet": ["id"]}}
    )
    assert_rows(
        records.filter("file_id = 1").select("number", "cells", "storage"),
        [
            (1, ["1.5", None], ["real", "null"]),
            (2, ["dos", None], ["text", "null"]),
            (3, [None] * 2, ["null"] * 2),
        ],
    )
    assert_rows(records.filter("fault IS NOT NULL").select("file_id"), [(2,)])


def test_csv_parser_returns_records_or_rejects_entire_file(frame):
    long_field = '"' + 'x""' * 200_000 + '"'
    contents = [
        f'\N{BYTE ORDER MARK}a,"b\r\n""c",,""\r\n\n \\,\n{long_field}'.encode(),
        b'a,"b',
        b'a"b',
        b"a\rb",
        b"\xf1",
    ]
    records = parse_csv_records(frame("id bigint, content binary", enumerate(contents)))
    valid_rows = [["a", 'b\r\n"c', None, ""], [], [" \\", None], ['x"' * 200_000]]
    error_rows = [
        (file_id, None, None, error)
        for file_id, error in enumerate(["not CSV"] * 3 + ["not UTF-8"], 1)
    ]
    assert_rows(
        records,
        [(0, number, cells, None) for number, cells in enumerate(valid_rows, 1)]
        + error_rows,
    )


def test_blank_and_duplicate_headers_get_generated_names():
    assert column_names(["id", "", "ID", "fila", None]) == [
        "id",
        "column_2",
        "ID_3",
        "fila_4",
        "column_5",
    ]


def test_id_lookup_scales_to_many_unrelated_sheets(spark):
    sheet_expr = "if(id < 2, 'committee', string(id)) AS hoja"
    row_exprs = "if(id = 1, 2, 1) AS fila", "array('committee_id') AS celdas"
    df = spark.range(150_000).selectExpr("'main' AS libro", sheet_expr, *row_exprs)
    assert_rows(Workbooks(df).ids("committee"), [(None, "committee_id")])
