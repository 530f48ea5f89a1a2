"""Backfill a streaming job from the archived raw tables. Later runs process only newly added files."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    lit,
    lpad,
    percentile,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from curul.functions.moments import extract_date
from curul.operators.joins import union_by_name
from curul.sources.raw import SCHEMAS, RawData
from curul.sources.warehouse import Warehouse
from curul.streaming.inbox import Inbox

logger = logging.getLogger(__name__)

BACKFILL_BATCHES = 3
LEDGER_SCHEMA = "table_name string, path string, length bigint, modified timestamp"

Job = Callable[[Inbox, Warehouse], StreamingQuery]


class ArchiveChanged(Exception):
    """Raised when a file already consumed by a stream was modified or deleted. Its rows cannot be retracted."""


def backfill(
    job: Job,
    name: str,
    tables: Sequence[str],
    source: str,
    warehouse: Warehouse,
    batches: int,
) -> None:
    """Run the job on all unprocessed archived files, in several batches ordered by arrival date.

    The new data is split into batches of roughly equal size, which are added to ``streams/<name>/backlog`` atomically
    with a ledger of their source files. Each batch is then moved to the job's inbox and consumed before the next, so
    an interrupted run resumes where it stopped and no file is processed twice.
    """
    spark = warehouse.spark
    folder = warehouse.folder
    job_dir = f"streams/{name}"
    _extend_backlog(RawData(spark, source), tables, warehouse, job_dir, batches)
    for table in tables:
        folder.make(f"{job_dir}/inbox/{table}.parquet")

    pending = [
        (run, batch, table)
        for run in folder.names_in(f"{job_dir}/backlog")
        for table in tables
        for batch in folder.names_in(f"{job_dir}/backlog/{run}/{table}")
        if batch.startswith("span=")
    ]
    for batch_key in sorted({(run, batch) for run, batch, _ in pending}) or [None]:
        for run, batch, table in pending:
            if (run, batch) == batch_key:
                folder.move(
                    f"{job_dir}/backlog/{run}/{table}/{batch}",
                    f"{job_dir}/inbox/{table}.parquet/{run}-{batch}",
                )
        query = job(Inbox(spark, folder.path_of(f"{job_dir}/inbox")), warehouse)
        query.awaitTermination()
        dropped = sum(
            op.numRowsDroppedByWatermark
            for progress in query.recentProgress
            for op in progress.stateOperators
        )
        if dropped:
            logger.warning(
                "%s: %d rows came after their watermark had passed and were left out",
                name,
                dropped,
            )


def _extend_backlog(
    raw: RawData,
    tables: Sequence[str],
    warehouse: Warehouse,
    job_dir: str,
    batches: int,
) -> None:
    spark, folder = raw.spark, warehouse.folder
    runs = folder.names_in(f"{job_dir}/backlog")
    source_files = union_by_name(_list_table_files(raw, table) for table in tables)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(
        *(folder.path_of(f"{job_dir}/backlog/{run}/ledger") for run in runs)
    )
    if changed := ledger.join(source_files, source_files.columns, "left_anti").first():
        raise ArchiveChanged(
            f"{changed.path} has changed since it was consumed; stream into a new target"
        )

    new_files = source_files.join(ledger, "path", "left_anti")
    paths = dict(new_files.groupBy("table_name").agg(collect_list("path")).collect())
    if paths or not runs:
        staging = folder.reserve(f"{job_dir}/staging")
        new_files.select(ledger.columns).write.parquet(f"{staging.path}/ledger")
        _write_delivery_batches(
            {
                table: _read_exact_paths(spark, table, paths.get(table, []))
                for table in tables
            },
            batches,
            staging.path,
        )
        folder.move(staging.name, f"{job_dir}/backlog/{len(runs):06}")


def _list_table_files(raw: RawData, table: str) -> DataFrame:
    files = (
        raw.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(raw.paths_of(table))
    )
    return files.select(
        lit(table).alias("table_name"),
        "path",
        "length",
        col("modificationTime").alias("modified"),
    )


def _read_exact_paths(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    """Read exactly the given files, escaping any glob characters in their paths."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    )


def _write_delivery_batches(
    tables: Mapping[str, DataFrame], batches: int, path: str
) -> None:
    day = unix_date(extract_date("recibido"))
    daily_counts = (
        union_by_name(df.select(day.alias("day")) for df in tables.values())
        .groupBy("day")
        .count()
    )
    quantiles = lit([i / batches for i in range(batches)])
    (lower_bounds,) = daily_counts.agg(
        percentile("day", quantiles, col("count"))
    ).first()
    for table, df in tables.items():
        if lower_bounds is None:
            # Write one empty batch so that the job still creates its tables.
            df.write.parquet(f"{path}/{table}/span=0")
            continue
        batch_index = array_max(
            array(*(when(day >= bound, i) for i, bound in enumerate(lower_bounds)))
        )
        batch_label = coalesce(lpad(batch_index.cast("string"), 6, "0"), lit("undated"))
        # A partitioned write would sort all rows in each task. There are few batches, so scan once per batch instead.
        for (label,) in df.select(batch_label).distinct().collect():
            df.filter(batch_label == label).write.parquet(
                f"{path}/{table}/span={label}"
            )
