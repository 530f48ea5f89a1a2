"""Tests for task sizes and shuffle volume in jobs that process marks. All names are synthetic."""

import pytest
from curul.analytics.voters import closest_voters, voting_blocs
from curul.streaming.backfill import _write_delivery_batches
from curul.streaming.marks import stream_marks_upsert
from tests.comparison import assert_rows

MARKS = [
    {
        "congresista": f"Mar, Ivo {person}",
        "tipo": "votacion",
        "fecha": "2022-03-01",
        "hora": f"09:{vote // 60:02}:{vote % 60:02}",
        "grupo_parlamentario": "AP",
        "resultado": "SI" if (person + vote) % 3 else "NO",
    }
    for vote in range(200)
    for person in range(20)
]


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the split size so that ``MARKS`` needs more than one task."""
    monkeypatch.setattr("curul.session.DENSE_SPLIT_BYTES", 256, raising=False)


def collect_stage_metrics(spark, action, metric: str) -> list[int]:
    """Return ``metric`` for each stage that ``action`` triggers, including eager ones."""
    context = spark.sparkContext._jsc.sc()
    first_stage = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage, context.dagScheduler().nextStageId())
    return [
        getattr(context.statusStore().lastStageAttempt(stage), metric)()
        for stage in stages
    ]


def test_archive_is_split_into_batches_without_sorting(spark, tmp_path):
    received_expr = (
        "cast(date_add(date '2022-03-01', int(id % 3)) AS timestamp_ntz) AS recibido"
    )
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        received_expr, "lpad(string(id), 10000, 'x') AS text"
    )
    peak_memory = collect_stage_metrics(
        spark,
        lambda: _write_delivery_batches({"marks": df}, 3, str(tmp_path)),
        "peakExecutionMemory",
    )
    assert max(peak_memory) < 30_000 * 10_000
    assert_rows(
        spark.read.parquet(f"{tmp_path}/marks").groupBy("span").count(),
        [(n, 10_000) for n in range(3)],
    )


def test_large_marks_upsert_merges_in_multiple_tasks(spark, raw_folder, small_tasks):
    marks = stream_marks_upsert(
        spark, raw_folder(acta_congresista=MARKS * 2), batches=1
    )
    assert collect_stage_metrics(spark, marks.collect, "numTasks")[0] > len(
        marks.inputFiles()
    )
    assert_rows(marks.groupBy("deliveries").count(), [(2, len(MARKS))])


@pytest.fixture
def shuffles(spark, configure):
    """Return a function that counts a job's shuffled records in whole multiples of ``len(MARKS)``."""
    # Use small splits to get one task per core, as with a large table.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(
                2048 // spark.sparkContext.defaultParallelism
            )
        }
    )
    return lambda job: sum(
        collect_stage_metrics(spark, lambda: job().collect(), "shuffleWriteRecords")
    ) // len(MARKS)
