"""Tests for cases that an in-order backfill does not cover: out-of-order rows and failures around a commit."""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from operator import methodcaller

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curul.definitions import sql_definition
from curul.jobs import find_jobs
from curul.sources.warehouse import Warehouse
from curul.streaming import marks, results, tracking
from curul.streaming.backfill import ArchiveChanged
from curul.streaming.inbox import Inbox
from curul.streaming.sink import append_rows
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.raw_folders import DEFAULTS, write_raw_folder, write_raw_table
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


@dataclass(frozen=True)
class StreamCase:
    start: Callable
    inputs: Sequence[str]
    read: Callable
    needs_order: bool = False


STREAM_CASES = {
    "stream_attendance_metrics": StreamCase(
        marks.start_attendance_metrics, ["acta_congresista"], marks.stored_attendance
    ),
    "stream_marks_upsert": StreamCase(
        marks.start_marks_upsert, ["acta_congresista"], marks.stored_marks
    ),
    "stream_daily_outcomes": StreamCase(
        results.start_daily_outcomes,
        ["acta_resultado"],
        methodcaller("read", "daily_outcome"),
    ),
    "stream_roll_call_match": StreamCase(
        results.start_roll_call_match,
        ["acta_grupo", "acta_resultado"],
        methodcaller("read", "roll_call_match"),
        needs_order=True,
    ),
    "stream_tracking_ingest": StreamCase(
        tracking.start_tracking_ingest, ["seguimiento"], tracking.stored_steps
    ),
    "stream_bill_activity_bursts": StreamCase(
        tracking.start_activity_bursts, ["seguimiento"], tracking.stored_bursts
    ),
}


class FailsBeforeCommit(Warehouse):
    def commit(self, *args):
        raise OSError("stopped")


class FailsAfterCommit(Warehouse):
    def commit(self, *args):
        super().commit(*args)
        raise OSError("stopped")


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_processes_rows_exactly_once_across_failures(
    spark, odd, warehouse, tmp_path, name
):
    stream = STREAM_CASES[name]
    tables = generate_edge_case_tables(seed=1)
    start = (
        partial(stream.start, source=odd)
        if stream.start is tracking.start_tracking_ingest
        else stream.start
    )

    def write_inputs(half: int) -> None:
        for table in stream.inputs:
            rows = (
                sorted(tables[table], key=lambda row: row["recibido"])
                if stream.needs_order
                else tables[table]
            )
            halves = rows[: len(rows) // 2], rows[len(rows) // 2 :]
            write_raw_table(
                tmp_path / f"{table}.parquet" / f"{half}.parquet", table, halves[half]
            )

    def run_stream(warehouse_cls: type[Warehouse]) -> None:
        start(
            Inbox(spark, str(tmp_path)), warehouse_cls(spark, warehouse.folder.path)
        ).awaitTermination()

    write_inputs(0)
    run_stream(Warehouse)
    write_inputs(1)
    for failing_cls in (FailsBeforeCommit, FailsAfterCommit):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream(failing_cls)
    run_stream(Warehouse)
    assert_matches_sql(stream.read(warehouse), sql_definition(find_jobs()[name]), odd)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(spark, odd, warehouse):
    first_run = collect_sorted_rows(
        marks.stream_marks_upsert(spark, odd, warehouse.folder.path)
    )
    assert warehouse.current().batches["live_mark"] > 0
    assert_rows(marks.stream_marks_upsert(spark, odd, warehouse.folder.path), first_run)
    processed_count = (
        sum(row[-1] for row in first_run) + warehouse.read("rejected_mark").count()
    )
    assert processed_count == len(generate_edge_case_tables(seed=1)["acta_congresista"])


@pytest.mark.parametrize("files", [1, 3, 4])
@pytest.mark.parametrize("name", STREAM_CASES)
def test_rerun_ingests_newly_delivered_files(
    spark, odd, warehouse, tmp_path, name, files
):
    job = find_jobs()[name]
    tables = generate_edge_case_tables(seed=1)
    inputs = STREAM_CASES[name].inputs
    for table in ("proyecto_ley", "hoja_fila"):
        write_raw_table(tmp_path / f"{table}.parquet", table, tables[table])
    sorted_tables = {
        table: sorted(tables[table], key=lambda row: (DEFAULTS | row)["recibido"])
        for table in inputs
    }
    for table, rows in sorted_tables.items():
        for part in range(files):
            initial_rows = rows[part : len(rows) // 2 : files]
            write_raw_table(
                tmp_path / f"{table}.parquet" / f"{part}.parquet", table, initial_rows
            )
    job(spark, str(tmp_path), warehouse.folder.path, batches=1)
    for table, rows in sorted_tables.items():
        write_raw_table(
            tmp_path / f"{table}.parquet" / "later [1].parquet",
            table,
            rows[len(rows) // 2 :],
        )
    assert_matches_sql(
        job(spark, str(tmp_path), warehouse.folder.path, batches=1),
        sql_definition(job),
        odd,
    )


def test_inbox_ingests_new_file_with_old_mtime(spark, warehouse, tmp_path):
    for name, mtime in (("new", 1_700_000_000), ("old", 1_600_000_000)):
        path = tmp_path / "acta_congresista.parquet" / f"{name}.parquet"
        write_raw_table(path, "acta_congresista", [{"tipo": "asistencia"}])
        os.utime(path, (mtime, mtime))
        marks.start_attendance_metrics(
            Inbox(spark, str(tmp_path)), warehouse
        ).awaitTermination()
    assert_rows(marks.stored_attendance(warehouse).select("marks"), [(2,)])


def test_rerun_raises_if_archive_was_rewritten(spark, warehouse, tmp_path):
    source = write_raw_folder(tmp_path, {"acta_congresista": [{"tipo": "asistencia"}]})
    marks.stream_attendance_metrics(spark, source, warehouse.folder.path)
    write_raw_folder(
        tmp_path, {"acta_congresista": [{"tipo": "asistencia"}, {"tipo": "votacion"}]}
    )
    with pytest.raises(ArchiveChanged, match="acta_congresista"):
        marks.stream_attendance_metrics(spark, source, warehouse.folder.path)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_late_row_does_not_rewrite_existing_data(spark, odd, tmp_path, name):
    stream = STREAM_CASES[name]
    warehouse = Warehouse(spark, str(tmp_path / "live"))
    start = (
        partial(stream.start, source=odd)
        if stream.start is tracking.start_tracking_ingest
        else stream.start
    )

    def make_row(index: int) -> dict:
        timestamp = datetime(2022, 3, 1) + timedelta(seconds=index)
        roll_call = {
            "tipo": "votacion" if "outcomes" in name else "asistencia",
            "hora": f"{timestamp:%X}",
        }
        keys = {"congresista": f"p{index}", "proyecto_ley_id": f"b{index}"}
        return roll_call | keys | {"fecha": "2022-03-01", "recibido": timestamp}

    def ingest_and_count_rows(filename: str, rows: list[dict]) -> int:
        for table in stream.inputs:
            write_raw_table(tmp_path / f"{table}.parquet" / filename, table, rows)
        start(Inbox(spark, str(tmp_path)), warehouse).awaitTermination()
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "live" / "data").rglob("*.parquet")
        )

    initial_count = ingest_and_count_rows(
        "0.parquet", [make_row(index) for index in range(1, 2001)]
    )
    assert (
        initial_count >= 2000
        and 1 <= ingest_and_count_rows("1.parquet", [make_row(0)]) - initial_count <= 2
    )


def test_roll_call_match_lane_count_must_match_checkpoint(spark, odd, warehouse):
    matched = results.stream_roll_call_match(
        spark, odd, warehouse.folder.path, batches=1, lanes=7
    )
    assert_matches_sql(matched, sql_definition(results.stream_roll_call_match), odd)
    with pytest.raises(ValueError, match="7 lanes"):
        results.start_roll_call_match(Inbox(spark, odd), warehouse, lanes=8)


def test_small_batch_folders_are_compacted_in_tiers(spark, warehouse):
    for batch_id in range(7):
        with warehouse.draft() as draft:
            append_rows(
                draft,
                "numbers",
                spark.range(batch_id, batch_id + 1),
                folders_per_tier=2,
            )
        assert draft.partitions("numbers").total() == (batch_id + 1).bit_count()
    assert_rows(warehouse.read("numbers"), zip(range(7)))
