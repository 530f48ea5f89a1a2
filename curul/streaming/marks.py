"""Streaming jobs for individual roll call marks. Corrections arrive up to a year late, so neither uses a watermark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from curul.functions.measures import last_row, percentage
from curul.plans.candidates.members import with_person_slug
from curul.plans.plenary.roll_calls import (
    DELIVERY_ORDER,
    LEAVE_CODES,
    OTHER_CODES,
    ROLL_CALL_KEY,
    is_attendance_check,
    has_valid_timestamp,
)
from curul.session import session_for_dense_table, repartition_to_cores
from curul.sources.scratch import materialize_dense
from curul.sources.warehouse import Draft, Warehouse
from curul.streaming.backfill import BACKFILL_BATCHES, backfill
from curul.streaming.inbox import Inbox
from curul.streaming.sink import append_rows, write_stream


def start_attendance_metrics(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Append updated counts to ``live_attendance`` for each person with attendance marks in a batch.

    The state holds one row per person, regardless of the number of marks.
    """
    metric_codes = {
        "present": ["PRE"],
        "absent": ["AUS"],
        "license_total": LEAVE_CODES,
        "other_total": OTHER_CODES,
    }
    counts = {
        name: count_if(col("resultado").isin(*codes))
        for name, codes in metric_codes.items()
    }
    attendance = (
        with_person_slug(inbox.read("acta_congresista").filter(is_attendance_check()))
        .groupBy("person")
        .agg(
            F.count("*").alias("marks"),
            *(count.alias(name) for name, count in counts.items()),
            percentage(counts["present"], F.count("*")).alias("present_percentage"),
            F.max("recibido").alias("last_received"),
        )
    )

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        append_rows(draft, "live_attendance", batch_df, _get_latest_counts)

    return write_stream(
        attendance,
        "live_attendance",
        inbox,
        warehouse,
        write_batch,
        output_mode="update",
    )


def stored_attendance(warehouse: Warehouse) -> DataFrame:
    """Return each person's current attendance counts."""
    return _get_latest_counts(warehouse.read("live_attendance"))


def start_marks_upsert(inbox: Inbox, warehouse: Warehouse) -> StreamingQuery:
    """Append each batch's latest mark per person and roll call to ``live_mark``, invalid rows to ``rejected_mark``."""

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        reason = when(~has_valid_timestamp(), "bad_date_or_time").when(
            col("person") == "", "no_name"
        )
        marks = materialize_dense(
            with_person_slug(repartition_to_cores(batch_df)).withColumn(
                "reason", reason
            )
        )
        append_rows(
            draft, "rejected_mark", marks.filter(isnotnull("reason")).drop("person")
        )
        valid_marks = marks.filter(isnull("reason")).withColumn("deliveries", lit(1))
        append_rows(
            draft, "live_mark", _merge_latest_marks(valid_marks), _merge_latest_marks
        )

    return write_stream(
        inbox.read("acta_congresista"), "live_mark", inbox, warehouse, write_batch
    )


def stored_marks(warehouse: Warehouse) -> DataFrame:
    """Return the latest mark for each person and roll call."""
    files = warehouse.current().files["live_mark"]
    spark = session_for_dense_table(
        warehouse.spark, sum(map(warehouse.folder.size_of, files.folders))
    )
    return _merge_latest_marks(Warehouse(spark, warehouse.folder.path).load(files))


def stream_attendance_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived marks and return each person's attendance counts."""
    warehouse = Warehouse(spark, target)
    backfill(
        start_attendance_metrics,
        "live_attendance",
        ["acta_congresista"],
        source,
        warehouse,
        batches,
    )
    return stored_attendance(warehouse)


def stream_marks_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Backfill from the archived marks and return the latest mark for each person and roll call."""
    warehouse = Warehouse(spark, target)
    backfill(
        start_marks_upsert,
        "live_mark",
        ["acta_congresista"],
        source,
        warehouse,
        batches,
    )
    return stored_marks(warehouse)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return each person's latest counts. Counts only increase, so the row with the most marks is the latest."""
    return (
        counts.groupBy("person")
        .agg(last_row(*counts.columns[1:]).alias("counts"))
        .select("person", "counts.*")
    )


def _merge_latest_marks(deliveries: DataFrame) -> DataFrame:
    # Partition by person and date so that the repeated values compress well in the shuffle and the output files.
    grouped = deliveries.repartition("person", "fecha").groupBy(
        "person", "fecha", "hora", "tipo"
    )
    merged = grouped.agg(
        last_row(*DELIVERY_ORDER).alias("mark"), F.sum("deliveries").alias("deliveries")
    )
    mark_columns = ("mark.resultado", "mark.grupo_parlamentario", "mark.recibido")
    return merged.select(*ROLL_CALL_KEY, "person", *mark_columns, "deliveries")
