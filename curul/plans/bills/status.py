"""Derive each bill's status from its tracking history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from curul.functions.measures import last_row
from curul.functions.parsing import parse_date
from curul.functions.text import slugify
from curul.operators.changes import upsert
from curul.sources.raw import RawData
from curul.sources.warehouse import Warehouse

IN_COMMITTEE = "en-comision"
PUBLISHED_AS_LAW = "publicado"

STATUS_TABLE = "bill_current_status"


def get_dated_steps(raw: RawData) -> DataFrame:
    """Return steps with a bill ID and a valid date, adding the parsed ``day`` and ``status`` (slug of ``estado``)."""
    parsed_columns = {"day": parse_date("fecha"), "status": slugify("estado")}
    steps = raw["seguimiento"].withColumns(parsed_columns)
    return steps.filter(isnotnull("proyecto_ley_id") & isnotnull("day"))


def laws(raw: RawData) -> DataFrame:
    """Return the ``proyecto_ley_id`` of every step that publishes a bill as law, including undated steps."""
    return (
        raw["seguimiento"]
        .filter(slugify("estado") == PUBLISHED_AS_LAW)
        .select("proyecto_ley_id")
    )


def bill_status_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert each bill's latest step into the status table and report the merge action for each bill.

    Bills not yet in the table are seeded with the status from the bill record, which is often stale.
    """
    raw = RawData(spark, source)
    warehouse = Warehouse(spark, target)
    initial_statuses = raw["proyecto_ley"].select(
        col("id").alias("bill_id"),
        slugify("ultimo_estado").alias("status_slug"),
        lit(None).cast("date").alias("status_date"),
        lit("kept").alias("action"),
    )
    if STATUS_TABLE in warehouse.current():
        existing = warehouse.read(STATUS_TABLE)
        existing = existing.unionByName(
            initial_statuses.join(existing, "bill_id", "left_anti")
        )
    else:
        existing = warehouse.publish({STATUS_TABLE: initial_statuses})[STATUS_TABLE]

    latest = (
        get_dated_steps(raw)
        .filter(isnotnull("estado"))
        .groupBy(col("proyecto_ley_id").alias("bill_id"))
        .agg(last_row("day", "recibido", "status").alias("step"))
        .select(
            "bill_id",
            col("step.status").alias("status_slug"),
            col("step.day").alias("status_date"),
        )
    )
    merged = upsert(
        existing.drop("action"), latest, ["bill_id"], compared=["status_slug"]
    )
    return warehouse.publish({STATUS_TABLE: merged})[STATUS_TABLE]
