"""Tests for the scan and shuffle behavior of jobs that read the largest table."""

import re

import pytest

from curul.analytics.attendance import attendance_trend
from curul.session import repartition_to_cores
from tests.comparison import get_executed_plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            attendance_trend,
            ["congresista", "fecha", "hora", "tipo", "resultado", "recibido"],
        ),
    ],
)
def test_marks_scan_uses_filter_pushdown_column_pruning_and_partial_aggregation(
    spark, odd, configure, job, columns
):
    # Use small splits to get one task per core, as with a large table.
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.files.maxPartitionBytes": "64",
        }
    )
    lines = get_executed_plan(job(spark, odd)).splitlines()
    (scan_index,) = [
        index for index, line in enumerate(lines) if "acta_congresista.parquet" in line
    ]
    assert "EqualTo(tipo,asistencia)" in lines[scan_index]
    assert (
        re.findall(r"(\w+):", lines[scan_index].partition("ReadSchema:")[2]) == columns
    )
    downstream = [
        line for line in lines[:scan_index] if "Aggregate" in line or "Exchange" in line
    ]
    assert "partial_" in downstream[-1]


def test_repartitions_only_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    single_df, parallel_df = (
        spark.range(0, 100, 1, num_partitions) for num_partitions in (1, cores)
    )
    assert (
        repartition_to_cores(single_df).rdd.getNumPartitions() == cores
        and repartition_to_cores(parallel_df) is parallel_df
    )


def count_rows_read(spark, action) -> int:
    """Count the rows read from files by all Spark jobs that ``action`` triggers, including eager ones."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage = get_next_stage_id()
    action()
    context.listenerBus().waitUntilEmpty()
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in range(first_stage, get_next_stage_id())
    )
