import pytest

from curul.operators.constraints import ValidationError
from curul.plans.bills.status import bill_status_merge
from curul.plans.candidates.maintenance import candidate_patch_merge
from curul.plans.catalog.names import rename_by_dictionary, static_finish
from tests.comparison import assert_rows, collect_sorted_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def test_static_finish_assigns_unique_ids_to_non_income_entries(spark, odd, warehouse):
    ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            static_finish(spark, odd, warehouse.folder.path).select("row_id")
        )
        if row_id
    ]
    # The data dictionary in the edge-case tables renames ``seccion`` to ``part``.
    assert (
        len(ids)
        == len(set(ids))
        == warehouse.read("declaracion").filter("part != 'ingreso'").count()
    )


def test_strict_rename_raises_on_name_conflict(spark, odd, warehouse):
    with pytest.raises(ValidationError, match="same name"):
        rename_by_dictionary(spark, odd, warehouse.folder.path, strict=True)
    assert not warehouse.current()


def test_bill_status_merge_is_idempotent(spark, odd, warehouse):
    first_run = collect_sorted_rows(
        bill_status_merge(spark, odd, warehouse.folder.path)
    )
    assert {row[-1] for row in first_run} == {"inserted", "updated", "kept"}
    assert_rows(
        bill_status_merge(spark, odd, warehouse.folder.path),
        [(*row[:-1], "kept") for row in first_run],
    )


def test_unmatched_patches_are_reported(spark, odd, warehouse):
    candidate_patch_merge(spark, odd, warehouse.folder.path)
    assert_rows(warehouse.read("unmatched_patch").select("id_dni"), [("404",), ("x",)])
