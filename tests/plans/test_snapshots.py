from pathlib import Path

import pytest
from curul.plans.snapshots.sync import publish_if_changed, refresh_if_changed
from curul.sources.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def get_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in Path(warehouse.folder.path).rglob("*")
    }


def test_publishing_unchanged_rows_modifies_no_files(spark, frame, tmp_path):
    shared = Warehouse(spark, str(tmp_path))

    def publish(*values, force=False) -> str:
        return publish_if_changed({"a": frame("n int", zip(values))}, shared, force)

    assert publish(1, 1, None) == "created"
    mtimes_before = get_file_mtimes(shared)
    assert publish(None, 1, 1) == "unchanged"
    assert get_file_mtimes(shared) == mtimes_before
    assert publish(1, None, None) == publish(1, None, None, force=True) == "updated"


def test_refresh_replaces_all_tables_if_any_changed_and_otherwise_writes_nothing(
    spark, warehouse, tmp_path
):
    shared = Warehouse(spark, str(tmp_path))
    warehouse.publish({"a": spark.range(2), "b": spark.range(2)})
    shared.publish({"a": spark.range(2), "b": spark.range(1, 4)})
    report = refresh_if_changed(warehouse, shared, ["a", "b"])
    assert_rows(report, [("a", 2, 0, 0, "replaced", 2), ("b", 2, 2, 1, "replaced", 3)])
    mtimes_before = get_file_mtimes(warehouse)
    assert_rows(
        refresh_if_changed(warehouse, shared, ["b"]), [("b", 3, 0, 0, "unchanged", 3)]
    )
    with pytest.raises(FileNotFoundError):
        refresh_if_changed(warehouse, shared, ["a", "missing"])
    assert get_file_mtimes(warehouse) == mtimes_before
