import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from curul.sources.warehouse import ConcurrentChange, Warehouse
from tests.comparison import assert_rows


@pytest.fixture
def numbers(frame):
    return lambda *values: frame("n int", zip(values))


def test_multi_table_commit_is_atomic_for_readers(spark, warehouse, numbers):
    v1 = warehouse.publish({"a": numbers(1), "b": numbers(1), "odd/name": numbers(1)})
    reader = Warehouse(spark, warehouse.folder.path)
    with warehouse.draft() as draft:
        draft.write("a", numbers(2))
        draft.append("b", numbers(2))
        draft.wait()
        assert reader.current().number == v1.number
    for name, values in {"a": [2], "b": [1, 2], "odd/name": [1]}.items():
        assert_rows(reader.read(name), zip(values))
    assert_rows(v1["a"], [(1,)])


def test_failed_write_publishes_nothing_and_leaves_no_files(spark, warehouse, numbers):
    warehouse.publish({"a": numbers(1)})
    folders_before = warehouse.folder.names_in("data")
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.publish(
            {
                "a": numbers(2),
                "b": spark.range(1).filter(assert_true(col("id") > 0).isNull()),
            }
        )
    assert warehouse.current().number == 1
    assert warehouse.folder.names_in("data") == folders_before


def test_concurrent_writes_conflict_only_on_same_table(warehouse, numbers):
    with warehouse.draft() as draft:
        draft.write("a", numbers(1))
        warehouse.publish({"b": numbers(1)})
    assert set(warehouse.current()) == {"a", "b"}
    with pytest.raises(ConcurrentChange), warehouse.draft() as draft:
        draft.write("a", numbers(2))
        warehouse.publish({"a": numbers(3)})
    assert_rows(warehouse.read("a"), [(3,)])


def test_revert_restores_old_tables_and_drops_new_ones(warehouse, numbers):
    v1 = warehouse.publish({"a": numbers(1)})
    warehouse.publish({"a": numbers(2), "b": numbers(2), "c": numbers(2)})
    assert set(warehouse.revert(v1, ["a", "b"])) == {"a", "c"}
    assert_rows(warehouse.read("a"), [(1,)])


def test_latest_version_is_resolved_and_its_folders_are_not_obsolete(
    spark, warehouse, numbers
):
    v1 = warehouse.publish({"a": numbers(1), "b": numbers(1)})
    v2 = warehouse.publish({"a": numbers(2)})
    for version_number in range(3, 13):
        warehouse.revert(v2)
        assert (
            Warehouse(spark, warehouse.folder.path).current().number == version_number
        )
    assert_rows(
        warehouse.obsolete_folders(kept_versions=11), [(*v1.files["a"].folders, 1)]
    )
    assert_rows(warehouse.obsolete_folders(kept_versions=12), [])


def test_cleanup_preserves_retained_versions_open_drafts_and_folders_of_other_runs(
    warehouse, numbers
):
    warehouse.folder.make("data/of-another-run")
    v1, v2, v3 = (warehouse.publish({"a": numbers(n)}) for n in (1, 2, 3))
    with warehouse.draft() as draft:
        draft.write("b", numbers(4), lit("even"))
        draft.wait()
        assert warehouse.free_replaced(kept_versions=2) == list(v1.files["a"].folders)
        draft.drop("a")
    assert_rows(v2["a"], [(2,)])
    with pytest.raises(FileNotFoundError, match="retired"):
        warehouse.revert(v1)

    assert warehouse.free_replaced(kept_versions=1) == sorted(
        [*v2.files["a"].folders, *v3.files["a"].folders]
    )
    assert warehouse.free_replaced(kept_versions=1) == []
    assert list(warehouse.current()) == ["b"] and warehouse.folder.exists(
        "data/of-another-run"
    )
    assert_rows(warehouse.read("b"), [(4,)])


def test_retained_partitions_are_not_rewritten(warehouse, numbers):
    parity = (col("n") % 2).cast("string")
    with warehouse.draft() as draft:
        draft.write("a", numbers(1, 2), parity)
    even_files = draft.read_partitions("a", ["0"]).inputFiles()
    with warehouse.draft() as draft:
        draft.write("a", numbers(3), parity, keep=["0"])
    assert_rows(warehouse.read("a"), [(2,), (3,)])
    assert set(even_files) < set(warehouse.read("a").inputFiles())


def test_write_split_preserves_all_rows_and_schema_of_empty_tables(warehouse, frame):
    with warehouse.draft() as draft:
        draft.write_split(
            frame("size string", zip(["S", "M", None])),
            "size",
            {"S": "small", "L": "large"},
            "other",
        )
    assert_rows(warehouse.read("small"), [("S",)])
    assert_rows(warehouse.read("other"), [("M",), (None,)])
    assert warehouse.read("large").columns == ["size"]
    assert_rows(warehouse.read("large"), [])


def test_append_raises_on_schema_mismatch(warehouse, numbers, frame):
    warehouse.publish({"a": numbers(1)})
    with pytest.raises(
        ValueError, match="must have its columns"
    ), warehouse.draft() as draft:
        draft.append("a", frame("n string", [("1",)]))
