"""Shared definitions and transformations for roll call jobs.

A roll call is keyed by ``tipo``, ``fecha`` and ``hora``. Consoles re-send marks and clerks correct them months later,
so a person's *current mark* in a roll call is the latest one delivered. A *ballot* is a current mark of yes, no or
abstain in a vote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from curul.functions.measures import last_row
from curul.functions.moments import extract_date, format_time
from curul.functions.parsing import parse_timestamp
from curul.operators.gathering import collect_within_partitions
from curul.plans.candidates.members import with_person_slug
from curul.session import repartition_to_cores
from curul.sources.raw import RawData

ATTENDANCE = "asistencia"
VOTE = "votacion"

ROLL_CALL_KEY = ("tipo", "fecha", "hora")
MARK_KEY = ("held_at", "person", "tipo")
# Equivalent to MARK_KEY, for rows already grouped by person and day.
DAILY_MARK_KEY = ("person", "day", "held_at", "tipo")
DELIVERY_ORDER = ("recibido", "resultado", "grupo_parlamentario")

BALLOT_CODES = ("SI", "NO", "ABST")
LEAVE_CODES = ("LE", "LO", "LP")
OTHER_CODES = ("FA", "F")


def is_attendance_check() -> Column:
    """Return whether the row belongs to an attendance check."""
    return col("tipo") == ATTENDANCE


def is_vote() -> Column:
    """Return whether the row belongs to a vote."""
    return col("tipo") == VOTE


def is_ballot() -> Column:
    """Return whether the mark is a yes, no or abstention in a vote."""
    return is_vote() & col("resultado").isin(*BALLOT_CODES)


def has_valid_timestamp() -> Column:
    """Return whether the roll call's date and time can both be parsed."""
    return held_at().isNotNull()


def is_approved() -> Column:
    """Return whether the votes in favour reach the quorum, or null if either value is null."""
    return col("votos_si") >= col("quorum")


def held_at() -> Column:
    """Return the roll call's timestamp, or null if :func:`has_valid_timestamp` is false."""
    return parse_timestamp("fecha", "hora").alias("held_at")


def raw_date_time_columns() -> list[Column]:
    """Reconstruct the raw ``fecha`` and ``hora`` columns from ``held_at``."""
    return [
        extract_date("held_at").cast("string").alias("fecha"),
        format_time("held_at").alias("hora"),
    ]


def get_delivered_marks(
    raw: RawData, kind: str | None = None, with_group: bool = False
) -> DataFrame:
    """Return the :data:`DAILY_MARK_KEY` and ``delivery`` of marks with a valid date, time and name.

    Marks are filtered by ``kind`` if given. Duplicate deliveries appear at least once. The group is only a tiebreaker
    between equal results, so it is read only when ``with_group`` is set.

    Each person's marks for a day are slugified and shuffled as one row, to avoid repeating the name in every mark.
    Aggregations and windows whose keys include ``person`` and ``day`` need no further shuffle.
    """
    marks = _explode_marks(_collect_daily_deliveries(raw, kind, with_group), kind)
    return marks.select(
        *DAILY_MARK_KEY, struct(*_delivery_order_columns(with_group)).alias("delivery")
    )


def deduplicate_marks(deliveries: DataFrame) -> DataFrame:
    """Keep the latest :func:`get_delivered_marks` row per roll call and person, still partitioned by person and day."""
    latest_marks = deliveries.groupBy(*DAILY_MARK_KEY).agg(
        F.max("delivery").alias("mark")
    )
    return latest_marks.select(*MARK_KEY, "day", "mark.*")


def get_current_daily_marks(
    raw: RawData, kind: str | None = None, with_group: bool = False
) -> DataFrame:
    """Return one row per ``person`` and ``day``, with a possibly empty array of current ``marks`` in roll call order.

    See :func:`get_delivered_marks` for the arguments; marks omit ``tipo`` when ``kind`` is set. Each day is sorted
    independently, so memory use is bounded by one day's marks regardless of how many a task processes.
    """
    daily_marks = _collect_daily_deliveries(raw, kind, with_group).withColumn(
        "marks", sort_array("marks")
    )

    def null_if_superseded(mark: Column, next_mark: Column) -> Column:
        is_last = ~mark["held_at"].eqNullSafe(next_mark["held_at"])
        return when(
            is_last if kind else is_last | (mark["tipo"] != next_mark["tipo"]), mark
        )

    current_marks = zip_with(
        "marks", F.slice("marks", 2, size("marks")), null_if_superseded
    )
    return daily_marks.withColumn(
        "marks", F.filter(current_marks, lambda mark: mark.isNotNull())
    )


def get_current_marks(
    raw: RawData, kind: str | None = None, with_group: bool = False
) -> DataFrame:
    """Return the latest mark per roll call and person. See :func:`get_delivered_marks` for the arguments."""
    return _explode_marks(get_current_daily_marks(raw, kind, with_group), kind).select(
        *MARK_KEY, "day", *_delivery_order_columns(with_group)
    )


def get_marks_with_group(raw: RawData, kind: str | None = None) -> DataFrame:
    """Return the :func:`get_current_marks` rows that have a group, with its raw code in ``group_code``."""
    marks = get_current_marks(raw, kind, with_group=True).withColumnRenamed(
        "grupo_parlamentario", "group_code"
    )
    return marks.filter(isnotnull("group_code"))


def ballots(raw: RawData) -> DataFrame:
    """Return the current marks that are ballots, with the vote's timestamp in ``vote``."""
    return (
        get_current_marks(raw, VOTE)
        .filter(is_ballot())
        .withColumnRenamed("held_at", "vote")
    )


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest ``votos_si`` and ``quorum`` per vote. All input rows must be votes with valid timestamps."""
    latest_results = results.groupBy("fecha", "hora").agg(
        last_row("recibido", "votos_si", "quorum").alias("result")
    )
    return latest_results.select("fecha", "hora", "result.*")


def _delivery_order_columns(with_group: bool) -> tuple[str, ...]:
    return DELIVERY_ORDER if with_group else DELIVERY_ORDER[:-1]


def _collect_daily_deliveries(
    raw: RawData, kind: str | None, with_group: bool
) -> DataFrame:
    """Collect the delivered ``marks`` per ``person`` and ``day``, as structs that sort by roll call, then delivery."""
    marks = raw["acta_congresista"]
    delivery_columns = _delivery_order_columns(with_group)
    if kind:
        marks = marks.filter(col("tipo") == kind)
    mark_columns = (
        ["held_at", *delivery_columns]
        if kind
        else ["held_at", "tipo", *delivery_columns]
    )
    timestamped_marks = (
        repartition_to_cores(marks)
        .withColumn("held_at", held_at())
        .withColumn("day", extract_date("held_at"))
    )
    partial_aggregates = with_person_slug(
        collect_within_partitions(
            timestamped_marks.select("congresista", "day", *mark_columns),
            ["congresista", "day"],
        )
    )
    # Rely on the aggregation skipping nulls, because a filter would make Spark evaluate the slug twice.
    valid_marks = when(
        isnotnull("day") & (col("person") != ""), arrays_zip(*mark_columns)
    )
    return partial_aggregates.groupBy("person", "day").agg(
        flatten(collect_list(valid_marks)).alias("marks")
    )


def _explode_marks(daily_marks: DataFrame, kind: str | None) -> DataFrame:
    # With a plain ``inline``, Spark would re-evaluate each array to check whether it is empty.
    marks = daily_marks.select("person", "day", inline_outer("marks")).filter(
        isnotnull("held_at")
    )
    return marks.withColumn("tipo", lit(kind)) if kind else marks
