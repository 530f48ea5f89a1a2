"""Publish snapshots to a shared warehouse and refresh a local copy from it, skipping writes when nothing changed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from curul.operators.changes import count_changes, same_rows
from curul.operators.joins import union_by_name
from curul.plans.plenary.roll_calls import (
    DAILY_MARK_KEY,
    raw_date_time_columns,
    get_delivered_marks,
    deduplicate_marks,
)
from curul.plans.snapshots.inventory import counted_rows
from curul.sources.literals import create_local_dataframe
from curul.sources.raw import RawData
from curul.sources.warehouse import Warehouse

REFRESH_REPORT_SCHEMA = "table_name string, rows_before bigint, added bigint, removed bigint, action string, rows_after bigint"


def build_bill_snapshot(raw: RawData) -> dict[str, DataFrame]:
    """Return the bill tables to publish, keyed by table name."""
    return {name: raw[name] for name in ("proyecto_ley", "seguimiento", "firmante")}


def build_plenary_snapshot(
    raw: RawData, before: str | None = None
) -> dict[str, DataFrame]:
    """Return the plenary tables with deduplicated marks, optionally using only rows received ``before`` a cutoff."""

    def apply_cutoff(df: DataFrame, received_col: str = "recibido") -> DataFrame:
        return (
            df.filter(col(received_col) < lit(before).cast("timestamp_ntz"))
            if before
            else df
        )

    marks_df = deduplicate_marks(
        apply_cutoff(get_delivered_marks(raw), "delivery.recibido")
    )
    return {
        "acta_congresista": marks_df.select(
            "tipo", *raw_date_time_columns(), "person", "resultado"
        ),
        "acta_grupo": apply_cutoff(raw["acta_grupo"]),
        "acta_resultado": apply_cutoff(raw["acta_resultado"]),
        "plenos": raw["plenos"],
    }


def publish_if_changed(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, force: bool = False
) -> str:
    """Publish the tables if ``force`` is set or any differs from its published version, ignoring row order.

    Returns ``created``, ``updated`` or ``unchanged``. No files are written when the result is ``unchanged``.
    """
    published = warehouse.current()
    if not force and all(
        name in published and same_rows(published[name], df)
        for name, df in tables.items()
    ):
        return "unchanged"
    warehouse.publish(tables)
    return "updated" if any(name in published for name in tables) else "created"


def refresh_if_changed(
    local: Warehouse, remote: Warehouse, names: Sequence[str]
) -> DataFrame:
    """Overwrite all the named local tables from the remote if any differs, and return a per-table change report.

    All remote tables are read from a single version. If the read fails, the local tables are left unchanged.
    """
    remote_tables, local_tables = remote.current(), local.current()
    missing = [name for name in names if name not in remote_tables]
    if missing:
        raise FileNotFoundError(f"{remote.folder.path} does not publish {missing}")

    def count_table_changes(name: str) -> DataFrame:
        local_df = (
            local_tables[name] if name in local_tables else remote_tables[name].limit(0)
        )
        return count_changes(local_df, remote_tables[name]).select(
            lit(name).alias("table_name"), "*"
        )

    change_counts = union_by_name(map(count_table_changes, names)).collect()
    schema_changed = any(
        name not in local_tables
        or local_tables[name].dtypes != remote_tables[name].dtypes
        for name in names
    )
    is_stale = schema_changed or any(row.added or row.removed for row in change_counts)
    if is_stale:
        local_tables = local.publish({name: remote_tables[name] for name in names})
    row_counts = counted_rows(local_tables, names)
    report = [
        (*row, "replaced" if is_stale else "unchanged", row_counts[row.table_name])
        for row in change_counts
    ]
    return create_local_dataframe(local.spark, report, REFRESH_REPORT_SCHEMA)


def snapshot_diff(
    spark: SparkSession, source: str, since: str = "2025-01-01"
) -> DataFrame:
    """Diff the current marks against those received before ``since``. An update yields a removed and an added row.

    One aggregation computes both the old and the new value of each mark, so the table is scanned and shuffled once.
    """
    delivery = col("delivery")
    is_before_cutoff = delivery["recibido"] < lit(since).cast("timestamp_ntz")
    states_df = (
        get_delivered_marks(RawData(spark, source), with_group=True)
        .groupBy(*DAILY_MARK_KEY)
        .agg(
            F.max(delivery).alias("added"),
            F.max(when(is_before_cutoff, delivery)).alias("removed"),
        )
    )
    changed_df = states_df.filter(
        ~col("added")
        .dropFields("recibido")
        .eqNullSafe(col("removed").dropFields("recibido"))
    )
    diff_df = changed_df.unpivot(
        list(DAILY_MARK_KEY), ["added", "removed"], "change", "mark"
    ).filter(isnotnull("mark"))
    return diff_df.select(
        "change",
        "tipo",
        *raw_date_time_columns(),
        "person",
        "mark.grupo_parlamentario",
        "mark.resultado",
    )
