from graphlib import CycleError

import pytest
from pyspark.sql.functions import col, lit

from curul.operators.cascade import change_keys, mark_deleted
from curul.operators.constraints import ForeignKey, Key
from tests.comparison import assert_rows

RELATIONS = [
    ForeignKey(Key("visit", "host"), Key("person", "id")),
    ForeignKey(Key("visit", "town"), Key("town", "id")),
    ForeignKey(Key("person", "town"), Key("town", "id")),
]


@pytest.fixture
def tables(frame):
    return {
        "town": frame("id int, name string", [(1, "gone"), (1, "gone"), (2, None)]),
        "person": frame("id int, town int", [(10, 1), (20, 2), (30, 9), (40, None)]),
        "visit": frame(
            "host int, town int", [(10, 1), (10, 2), (20, 1), (20, 2), (None, None)]
        ),
    }


def test_delete_cascades_through_any_foreign_key_and_keeps_orphans(tables):
    marked_tables = mark_deleted(tables, RELATIONS, "town", col("name") == "gone")
    assert_rows(marked_tables["town"].filter("not deleted"), [(2, None, False)])
    assert_rows(marked_tables["person"].filter("deleted"), [(10, 1, True)])
    assert_rows(
        marked_tables["visit"].filter("deleted"),
        [(10, 1, True), (10, 2, True), (20, 1, True)],
    )


def test_cyclic_foreign_keys_raise_error(tables):
    with pytest.raises(CycleError):
        mark_deleted(
            tables,
            [*RELATIONS, ForeignKey(Key("town", "id"), Key("visit", "town"))],
            "town",
            lit(True),
        )


def test_key_update_cascades_only_to_referencing_columns(tables, frame):
    updated_tables = change_keys(
        tables,
        RELATIONS,
        Key("person", "id"),
        frame("old int, new int", [(10, 20), (20, 1)]),
    )
    assert set(updated_tables) == {"person", "visit"}
    assert_rows(
        updated_tables["visit"], [(20, 1), (20, 2), (1, 1), (1, 2), (None, None)]
    )
