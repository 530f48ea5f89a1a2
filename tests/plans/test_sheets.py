import pytest

from curul.commands import edit_sheet
from curul.operators.constraints import ValidationError
from curul.plans.sheets.cascade import sheet_cascade
from tests.comparison import assert_rows
from tests.raw_folders import make_sheet_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

FOREIGN_KEYS_HEADER = ("child_table", "child_column", "parent_table", "parent_column")


def make_linked_sheets() -> list[dict]:
    foreign_keys = [
        ("seat", "group", "parliamentary_group", "id"),
        ("seat", "deputy", "seat", "id"),
        ("seat", "committee", "committee", "committee_id"),
        ("note", "about", "seat", "committee"),
        ("note", "about", "archive", "id"),
        ("absent", "id", "drafts", "id"),
    ]
    seats = [
        ("s1", "g1", "s3"),
        ("s2", "", "s1"),
        ("s3", "g2", "s2"),
        ("s4", "g2", "", "c2", "surplus"),
        (),
    ]
    return [
        *make_sheet_rows("main", "foreign_keys", FOREIGN_KEYS_HEADER, *foreign_keys),
        *make_sheet_rows(
            "main",
            "parliamentary_group",
            ("id", "active"),
            ("g1", "FALSE"),
            ("g1", "TRUE"),
            ("g2", "false"),
        ),
        *make_sheet_rows(
            "main",
            "committee",
            ("committee_id", "committee_slug"),
            *zip(("c1", "c2", "c2", "c3"), "aabb")
        ),
        *make_sheet_rows(
            "main", "seat", ("id", "group", "deputy", "committee"), *seats
        ),
        *make_sheet_rows("main", "note", ("about", "text"), ("c2", "c2")),
        *make_sheet_rows("main", "archive", ("id",), ("c2",)),
        *make_sheet_rows("main", "drafts", ("id",), ("d1",)),
        *make_sheet_rows("glossary", "glossary_topic", ("topic_id",), ("1",), ("01",)),
    ]


def test_deletes_and_key_updates_cascade_through_chains_and_cycles(
    spark, raw_folder, warehouse
):
    result = sheet_cascade(
        spark, raw_folder(hoja_fila=make_linked_sheets()), warehouse.folder.path
    )
    expected = {
        "parliamentary_group": [
            ("deleted", None),
            ("kept", ["g1", "TRUE"]),
            ("kept", ["g2", "false"]),
        ],
        "committee": [
            ("kept", ["c1", "a"]),
            *(("updated", row) for row in (["c1", "a"], ["c1", "b"], ["c2", "b"])),
        ],
        "seat": [
            *[("deleted", None)] * 3,
            ("updated", ["s4", "g2", None, "c1"]),
            ("kept", [None] * 4),
        ],
        "note": [("updated", ["c1", "c2"])],
        "archive": [("kept", ["c2"])],
        "glossary_topic": [("deleted", None), ("kept", ["01"])],
    }
    expected_rows = [
        (name, number, *row)
        for name, rows in expected.items()
        for number, row in enumerate(rows, 2)
    ]
    assert_rows(result.drop("libro"), expected_rows)
    assert_rows(
        warehouse.read("seat").select("id", "committee"), [("s4", "c1"), (None, None)]
    )
    assert_rows(warehouse.read("main_new_orphan"), [(6, "note", 2)])


def test_strict_edit_publishes_nothing_if_it_would_orphan_a_row(
    spark, raw_folder, warehouse
):
    source = raw_folder(hoja_fila=make_linked_sheets())
    target = warehouse.folder.path
    with pytest.raises(ValidationError, match="note"):
        edit_sheet(
            spark,
            source,
            target,
            "main",
            "archive",
            "id",
            change=["c2=c9"],
            strict=True,
        )
    assert not warehouse.current()


def test_cascade_returns_no_rows_for_empty_sheets(spark, blank):
    assert_rows(sheet_cascade(spark, blank), [])
