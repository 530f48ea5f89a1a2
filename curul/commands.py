"""CLI commands for file ingestion and warehouse maintenance."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curul.plans.intake import intake_folder
from curul.plans.rebuild import reload_signatures
from curul.plans.sheets.cascade import WorkbookEdit
from curul.plans.snapshots import backup as backups
from curul.plans.snapshots.inventory import describe_columns
from curul.plans.snapshots.sync import (
    build_bill_snapshot,
    build_plenary_snapshot,
    publish_if_changed,
    refresh_if_changed,
)
from curul.sources.csv_files import load_csv
from curul.sources.literals import create_local_dataframe
from curul.sources.raw import RawData
from curul.sources.sql_dumps import dump_lines, typed_tables, write_dump
from curul.sources.warehouse import Warehouse


def describe(spark: SparkSession, warehouse: str) -> DataFrame | str:
    """Describe every column of the published tables."""
    published = Warehouse(spark, warehouse).current()
    return describe_columns(published) if published else "nothing is published"


def read(
    spark: SparkSession, warehouse: str, table: str, version: int | None = None
) -> DataFrame:
    """Show or export a published table."""
    store = Warehouse(spark, warehouse)
    return (store.current() if version is None else store.version(version))[table]


def sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Run a Spark SQL query on a consistent snapshot of the published tables."""
    for name, df in Warehouse(spark, warehouse).current().items():
        df.createOrReplaceTempView(f"`{name}`")
    return spark.sql(query)


def history(spark: SparkSession, warehouse: str, versions: int = 20) -> DataFrame:
    """List the latest versions with their changed tables and notes, such as a failed stage."""
    store = Warehouse(spark, warehouse)
    latest = store.current().number
    snapshots = [
        store.version(number)
        for number in range(latest, max(latest - versions, 0) - 1, -1)
    ]
    rows = [
        (curr.number, curr.changed_since(prev), json.dumps(curr.notes))
        for curr, prev in zip(snapshots, snapshots[1:])
    ]
    return create_local_dataframe(
        spark, rows, "version int, changed array<string>, notes string"
    )


def obsolete(spark: SparkSession, warehouse: str, kept_versions: int = 10) -> DataFrame:
    """List the warehouse folders referenced only by older versions. Nothing is deleted."""
    return Warehouse(spark, warehouse).obsolete_folders(kept_versions)


def backup(
    spark: SparkSession,
    warehouse: str,
    folder: str,
    tables: Sequence[str] | None = None,
) -> str:
    """Copy published tables (all by default) into a new version of a backup folder."""
    backup_version = backups.back_up(
        Warehouse(spark, warehouse).current(), Warehouse(spark, folder), tables
    )
    return f"backup {backup_version.number}"


def restore(
    spark: SparkSession, warehouse: str, folder: str, version: int | None = None
) -> str:
    """Restore published tables from a backup (the latest by default)."""
    return f"version {backups.restore(Warehouse(spark, folder), Warehouse(spark, warehouse), version).number}"


def revert(spark: SparkSession, warehouse: str, version: int) -> str:
    """Roll back the warehouse by republishing an earlier version."""
    store = Warehouse(spark, warehouse)
    return f"version {store.revert(store.version(version)).number}"


def publish(
    spark: SparkSession,
    warehouse: str,
    shared: str,
    tables: Sequence[str],
    force: bool = False,
) -> str:
    """Copy tables to a shared folder unless it already contains the same rows."""
    published = Warehouse(spark, warehouse).current()
    return publish_if_changed(
        {name: published[name] for name in tables}, Warehouse(spark, shared), force
    )


def share(spark: SparkSession, source: str, shared: str, force: bool = False) -> str:
    """Publish snapshots of the raw bill and plenary tables to a shared folder, skipping unchanged snapshots."""
    raw = RawData(spark, source)
    store = Warehouse(spark, shared)
    snapshots = {
        "bills": build_bill_snapshot(raw),
        "plenary": build_plenary_snapshot(raw),
    }
    return ", ".join(
        f"{name} {publish_if_changed(tables, store, force)}"
        for name, tables in snapshots.items()
    )


def refresh(
    spark: SparkSession, warehouse: str, shared: str, tables: Sequence[str]
) -> DataFrame:
    """Refresh tables from a shared folder if any of them differ."""
    return refresh_if_changed(
        Warehouse(spark, warehouse), Warehouse(spark, shared), tables
    )


def clear(spark: SparkSession, warehouse: str, tables: Sequence[str]) -> DataFrame:
    """Truncate published tables, preserving their schemas."""
    return backups.clear_tables(Warehouse(spark, warehouse), tables)


def reload(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Reload members, bill steps and signatures as delivered, unless a signature has no matching member."""
    return reload_signatures(RawData(spark, source), Warehouse(spark, warehouse))


def edit_sheet(
    spark: SparkSession,
    source: str,
    warehouse: str,
    book: str,
    sheet: str,
    column: str,
    delete: Sequence[str] = (),
    change: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Delete rows by column value, apply updates given as OLD=NEW, and publish the workbook's tables."""
    edit = WorkbookEdit(RawData(spark, source).sheets, book)
    edit.delete(sheet, column, delete)
    changes_df = create_local_dataframe(
        spark, [pair.split("=", 1) for pair in change], "old string, new string"
    )
    edit.change_keys(sheet, column, changes_df)
    with Warehouse(spark, warehouse).draft() as draft:
        edit.write(draft, strict)
    return edit.outcome()


def dump(
    spark: SparkSession, warehouse: str, folder: str, tables: Sequence[str]
) -> str:
    """Export published tables to a new folder as a data-only PostgreSQL dump."""
    published = Warehouse(spark, warehouse).current()
    write_dump({name: published[name] for name in tables}, folder)
    return f"dumped version {published.number}"


def load_dump(
    spark: SparkSession, warehouse: str, folder: str, tables: Sequence[str]
) -> str:
    """Overwrite published tables from a dump in a single version, preserving their schemas."""
    store = Warehouse(spark, warehouse)
    schemas = {name: store.read(name).schema for name in tables}
    return f"version {store.publish(typed_tables(dump_lines(spark, folder), schemas)).number}"


COMMANDS = (
    *(intake_folder, load_csv, reload, edit_sheet, clear),
    *(describe, read, sql, history, obsolete),
    *(backup, restore, revert),
    *(publish, share, refresh, dump, load_dump),
)
