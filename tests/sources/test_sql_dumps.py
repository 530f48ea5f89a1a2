"""Tests for SQL dumps. The values that mimic dump syntax and the malformed dumps are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from curul.commands import dump, load_dump
from tests.comparison import assert_rows, collect_sorted_rows
from tests.side_by_side import run_concurrently

HEADER = "COPY public.bill (id, title) FROM stdin;"


@run_concurrently
def test_edge_case_values_round_trip_exactly(spark, frame, warehouse, tmp_path):
    texts = [
        None,
        "",
        r"\N",
        r"\.",
        "\\\\n",
        "\b\f\n\r\t\v",
        HEADER,
        "-- no comment",
        "ñ\N{LINE SEPARATOR}",
    ]
    typed_rows = [
        (datetime(2024, 3, 31, 2, 30, 0, 120_000), Decimal("-1.50"), True),
        (None, None, None),
    ]
    tables = {
        'odd "name"': frame("`a, b` string", zip(texts)),
        "typed": frame(
            "moment timestamp_ntz, amount decimal(5,2), flag boolean", typed_rows
        ),
        "empty": frame("n int", []),
    }
    warehouse.publish(tables)
    dump(spark, warehouse.folder.path, f"{tmp_path}/dump", list(tables))
    warehouse.publish({name: table.limit(1) for name, table in tables.items()})
    load_dump(spark, warehouse.folder.path, f"{tmp_path}/dump", list(tables))
    for name, table in tables.items():
        assert_rows(warehouse.read(name), collect_sorted_rows(table))
