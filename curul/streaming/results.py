"""Streaming jobs for roll call totals and group totals."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    try_divide,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from curul.functions.moments import event_time, format_month
from curul.functions.parsing import parse_date
from curul.operators.joins import union_by_name
from curul.plans.plenary.roll_calls import (
    ROLL_CALL_KEY,
    get_latest_results,
    is_approved,
    has_valid_timestamp,
    is_vote,
)
from curul.sources.scratch import materialize
from curul.sources.warehouse import Draft, Warehouse
from curul.streaming.backfill import BACKFILL_BATCHES, backfill
from curul.streaming.inbox import Inbox
from curul.streaming.sink import append_rows, write_stream

MATCH_WITHIN_SECONDS = 3600

# To reduce skew, a roll call's group totals are partitioned by time buckets of this length and by a salt (``lane``).
MATCH_SLOT_SECONDS = 6 * MATCH_WITHIN_SECONDS


def start_daily_outcomes(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally update the ``daily_outcome`` aggregate and append each batch's latest results to ``live_result``.

    A correction retracts the vote's previous outcome however late it arrives. Only the batch's votes are looked up,
    with files pruned by date, and only the affected monthly partitions (at most 31 rows each) are rewritten.
    """
    outcomes = {
        "approved": is_approved(),
        "rejected": ~is_approved(),
        "undecided": is_approved().isNull(),
    }

    def compute_deltas(results: DataFrame, sign: int) -> DataFrame:
        counts = (
            when(condition, sign).otherwise(0).alias(name)
            for name, condition in outcomes.items()
        )
        return get_latest_results(results).select(
            parse_date("fecha").alias("vote_date"), *counts
        )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        updates = materialize(get_latest_results(batch_df))
        days = [day for (day,) in updates.select("fecha").distinct().collect()]
        months = {day[:7] for day in days}
        deltas = [compute_deltas(updates, 1)]
        if "live_result" in draft:
            existing = (
                draft["live_result"]
                .filter(col("fecha").isin(days))
                .join(updates, ["fecha", "hora"], "semi")
            )
            totals = draft.read_partitions("daily_outcome", months)
            deltas = [
                totals,
                compute_deltas(existing, -1),
                compute_deltas(union_by_name([existing, updates]), 1),
            ]
        totals = (
            union_by_name(deltas)
            .groupBy("vote_date")
            .agg(*(F.sum(name).alias(name) for name in outcomes))
        )
        draft.write(
            "daily_outcome",
            totals,
            format_month("vote_date"),
            draft.partitions("daily_outcome").keys() - months,
        )
        append_rows(
            draft,
            "live_result",
            updates,
            lambda df: get_latest_results(df).orderBy("fecha", "hora"),
        )

    votes = inbox.read("acta_resultado").filter(is_vote() & has_valid_timestamp())
    votes = votes.select("fecha", "hora", "recibido", "votos_si", "quorum")
    return write_stream(votes, "daily_outcome", inbox, warehouse, write_batch)


def start_roll_call_match(
    inbox: Inbox,
    warehouse: Warehouse,
    lateness: str = "1 day",
    lanes: int | None = None,
) -> StreamingQuery:
    """Join group totals to their roll call's totals received within an hour, and append to ``roll_call_match``.

    Rows stay in the join state until both streams are ``lateness`` past that hour; a row that arrives further out of
    order is not matched. The join key also includes a time bucket (``slot``) and a salt (``lane``), so the rows of a
    skewed roll call are spread across tasks and each is compared only with rows received around the same time.

    ``lanes`` is the number of salt buckets. Roll call totals are replicated to every bucket, so it defaults to the
    square root of the cluster's core count. It is persisted with the checkpoint because the join state depends on it.
    """
    lanes = _get_persisted_bucket_count(warehouse, lanes)

    def read_with_watermark(table: str, prefix: str) -> DataFrame:
        df = inbox.read(table).withColumns(
            {
                f"{prefix}_time": event_time("recibido"),
                f"{prefix}_row": col("_metadata.row_index"),
            }
        )
        renames = {"recibido": f"{prefix}_received", "presentes": f"{prefix}_present"}
        return df.withColumnsRenamed(renames).withWatermark(f"{prefix}_time", lateness)

    def get_time_bucket(timestamp: Column) -> Column:
        return floor(unix_seconds(timestamp) / MATCH_SLOT_SECONDS)

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        append_rows(draft, "roll_call_match", batch_df)

    tolerance = expr(f"INTERVAL {MATCH_WITHIN_SECONDS} SECONDS")
    earliest = col("result_time") - tolerance
    latest = col("result_time") + tolerance
    groups = read_with_watermark("acta_grupo", "group").withColumns(
        {
            "slot": get_time_bucket(col("group_time")),
            "lane": (col("group_row") % lanes).cast("int"),
        }
    )
    results = (
        read_with_watermark("acta_resultado", "result")
        .withColumn(
            "slot",
            explode(sequence(get_time_bucket(earliest), get_time_bucket(latest))),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    )
    matched = (
        groups.join(results, [*ROLL_CALL_KEY, "slot", "lane"])
        .filter(col("group_time").between(earliest, latest))
        .select(
            *ROLL_CALL_KEY,
            col("grupo_parlamentario").alias("group_code"),
            "group_received",
            "result_received",
            try_divide("group_present", "result_present").alias("present_share"),
        )
    )
    return write_stream(matched, "roll_call_match", inbox, warehouse, write_batch)


def stream_daily_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived roll call totals and return daily counts of approved, rejected and undecided votes."""
    warehouse = Warehouse(spark, target)
    backfill(
        start_daily_outcomes,
        "daily_outcome",
        ["acta_resultado"],
        source,
        warehouse,
        batches,
    )
    return warehouse.read("daily_outcome")


def stream_roll_call_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
    lanes: int | None = None,
) -> DataFrame:
    """Backfill from the archived group and roll call totals and return the pairs received at most an hour apart.

    ``lanes`` is the number of salt buckets used to spread a skewed roll call's totals across tasks.
    """
    warehouse = Warehouse(spark, target)
    job = partial(start_roll_call_match, lanes=lanes)
    backfill(
        job,
        "roll_call_match",
        ["acta_grupo", "acta_resultado"],
        source,
        warehouse,
        batches,
    )
    return warehouse.read("roll_call_match")


def _get_persisted_bucket_count(warehouse: Warehouse, requested: int | None) -> int:
    folder = warehouse.folder
    path = "streams/roll_call_match/lanes"
    if not folder.exists(path):
        folder.create_text(
            path,
            str(
                requested
                or math.ceil(math.sqrt(warehouse.spark.sparkContext.defaultParallelism))
            ),
        )
    persisted = int(folder.read_text(path))
    if requested not in (None, persisted):
        raise ValueError(
            f"the checkpoint of roll_call_match has {persisted} lanes, not {requested}"
        )
    return persisted
