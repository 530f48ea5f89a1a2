"""Streaming jobs for bill tracking steps. Rows arrive weeks late, so neither uses a watermark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, to_date, when
from pyspark.sql.streaming import StreamingQuery

from curul.functions.parsing import parse_date
from curul.functions.text import slugify
from curul.operators.joins import lookup, union_by_name, with_match_flag
from curul.operators.row_ids import fingerprint
from curul.operators.sequences import merge_intervals
from curul.plans.bills.status import PUBLISHED_AS_LAW
from curul.sources.raw import RawData
from curul.sources.scratch import materialize
from curul.sources.warehouse import Draft, Warehouse
from curul.streaming.backfill import BACKFILL_BATCHES, backfill
from curul.streaming.inbox import Inbox
from curul.streaming.sink import append_rows, write_stream

STEP_COLUMNS = ("proyecto_ley_id", "fecha", "detalle", "comision", "estado")
STEP_TABLES = ("ingested_step", "rejected_step")

BURST_GAP = "INTERVAL 168 HOURS"


def start_tracking_ingest(
    inbox: Inbox, warehouse: Warehouse, source: str
) -> StreamingQuery:
    """Append new steps to ``ingested_step`` with their status id, or to ``rejected_step`` with the rejection reason.

    Bills and sheets are reloaded from ``source`` for each batch. Rows are deduplicated by a 128-bit fingerprint in
    the state store, first within salt buckets, so that a heavily duplicated row does not overload a single task.
    """
    outcome = (
        when(~col("known"), "unknown_bill")
        .when(parse_date("fecha").isNull(), "bad_date")
        .otherwise("loaded")
    )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        raw = RawData(batch_df.sparkSession, source)
        new_steps = materialize(batch_df)
        bills = (
            raw["proyecto_ley"]
            .select(col("id").alias("proyecto_ley_id"))
            .join(new_steps, "proyecto_ley_id", "semi")
        )
        with_slug = new_steps.withColumn("status", slugify("estado"))
        with_status_id = lookup(
            with_slug, "status", raw.sheets.ids("bill_status"), "status_id"
        )
        with_bill_flag = with_match_flag(
            with_status_id, "proyecto_ley_id", bills, "known"
        )
        validated = materialize(
            with_bill_flag.select(*STEP_COLUMNS, "status_id", outcome.alias("outcome"))
        )
        is_valid = col("outcome") == "loaded"
        append_rows(draft, "ingested_step", validated.filter(is_valid))
        append_rows(draft, "rejected_step", validated.filter(~is_valid))

    raw_steps = inbox.read("seguimiento")
    salt = col("_metadata.row_index") % inbox.spark.sparkContext.defaultParallelism
    steps = raw_steps.select(
        *STEP_COLUMNS, *fingerprint(raw_steps.select(*STEP_COLUMNS)), salt.alias("lane")
    )
    deduplicated = steps.dropDuplicates(["hash_1", "hash_2", "lane"]).dropDuplicates(
        ["hash_1", "hash_2"]
    )
    return write_stream(
        deduplicated.select(*STEP_COLUMNS),
        "ingested_step",
        inbox,
        warehouse,
        write_batch,
    )


def stored_steps(warehouse: Warehouse) -> DataFrame:
    """Return every distinct step with its validation outcome."""
    snapshot = warehouse.current()
    return union_by_name(snapshot[table] for table in STEP_TABLES)


def start_activity_bursts(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Sessionize each batch into bursts of a bill's updates at most a week apart, and append to ``activity_burst``.

    A session window would not emit a burst until the watermark closes it, and would drop late rows. Instead, bursts
    from different batches are merged when the table is read or compacted.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        # Same-day updates always share a burst, so pre-aggregate by day to bound the merge input for a skewed bill.
        daily = batch_df.groupBy(
            col("proyecto_ley_id").alias("bill_id"), to_date("recibido").alias("day")
        ).agg(
            F.min("recibido").alias("started"),
            F.max("recibido").alias("ended"),
            count("*").alias("updates"),
            bool_or(slugify("estado").eqNullSafe(PUBLISHED_AS_LAW)).alias("became_law"),
        )
        append_rows(
            draft, "activity_burst", _merge_bursts(daily.drop("day")), _merge_bursts
        )

    steps = inbox.read("seguimiento").filter(isnotnull("proyecto_ley_id"))
    return write_stream(steps, "activity_burst", inbox, warehouse, write_batch)


def stored_bursts(warehouse: Warehouse) -> DataFrame:
    """Return each bill's activity bursts, including those still open."""
    return _merge_bursts(warehouse.read("activity_burst"))


def stream_tracking_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived steps and return every distinct step with its validation outcome."""
    warehouse = Warehouse(spark, target)
    job = partial(start_tracking_ingest, source=source)
    backfill(job, "ingested_step", ["seguimiento"], source, warehouse, batches)
    return stored_steps(warehouse)


def stream_bill_activity_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived steps and return each bill's activity bursts."""
    warehouse = Warehouse(spark, target)
    backfill(
        start_activity_bursts,
        "activity_burst",
        ["seguimiento"],
        source,
        warehouse,
        batches,
    )
    return stored_bursts(warehouse)


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    intervals = bursts.withColumnsRenamed({"started": "start", "ended": "end"})
    aggregations = (
        F.sum("updates").alias("updates"),
        bool_or("became_law").alias("became_law"),
    )
    return merge_intervals(
        intervals, ["bill_id"], *aggregations, slack=expr(BURST_GAP)
    ).toDF(*bursts.columns)
