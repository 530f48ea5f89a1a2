"""Cascade deletes and key updates along the foreign keys declared between a workbook's sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from curul.operators.constraints import raise_on_violations
from curul.operators.joins import lookup, recode, union_by_name, with_match_flag
from curul.plans.naming import resolve_sheet_table_name
from curul.plans.sheets.relations import declared_relations
from curul.sources.literals import create_local_dataframe
from curul.sources.raw import RawData
from curul.sources.scratch import materialize
from curul.sources.warehouse import Draft, Warehouse
from curul.sources.workbooks import Workbooks, cell, column_names

FOREIGN_KEYS_SCHEMA = "key int, child_table string, child_position int, parent_table string, parent_position int"


class WorkbookEdit:
    """Edits to the text cells of one workbook, cascaded through any chain or cycle of foreign keys.

    Foreign key definitions are joined to the rows as data, so each cascade level needs a single query plan regardless
    of the number of keys.
    """

    def __init__(self, sheets: Workbooks, book: str):
        self.sheets = sheets
        self.book = book
        in_book = col("libro") == book
        foreign_keys = declared_relations(sheets).filter(in_book)
        foreign_keys = foreign_keys.select(
            "fila", "child_table", "child_position", "parent_table", "parent_position"
        )
        self._keys = foreign_keys.dropna().collect()
        self._involved = {
            sheet for key in self._keys for sheet in (key.child_table, key.parent_table)
        }
        aligned_cells = coalesce(
            transform("header", lambda _, position: cell(position)), array()
        )
        rows = sheets.data_rows.filter(in_book).join(
            sheets.header_rows, ["libro", "hoja"], "left"
        )
        self._original = self._rows = materialize(
            rows.select("hoja", "fila", aligned_cells.alias("celdas"))
        )

    def remaining(self, sheet: str, columns: Sequence[str]) -> DataFrame:
        """Select the given columns from a sheet's current rows."""
        cells = (
            self.sheets.titled(self.book, sheet, name).alias(name) for name in columns
        )
        return self._rows.filter(col("hoja") == sheet).select(*cells)

    def delete(self, sheet: str, column: str, values: Sequence[str]) -> None:
        """Delete rows matching any of the values and cascade to their children, even if another parent still matches."""
        self._involved.add(sheet)
        rows_to_delete = self._rows.filter(
            (col("hoja") == sheet)
            & self.sheets.titled(self.book, sheet, column).isin(*values)
        )
        while not (rows_to_delete := materialize(rows_to_delete)).isEmpty():
            self._rows = materialize(
                self._rows.join(rows_to_delete, ["hoja", "fila"], "left_anti")
            )
            children = self._ends(self._rows, "child").join(
                self._ends(rows_to_delete, "parent"), ["key", "value"], "semi"
            )
            rows_to_delete = children.select(self._rows.columns).distinct()

    def change_keys(self, sheet: str, column: str, key_mapping: DataFrame) -> None:
        """Apply an (old, new) mapping once to a column and every column that references it, directly or transitively."""
        self._involved.add(sheet)
        header = self.sheets.header(self.book, sheet) or []
        affected_columns = [(sheet, header.index(column))] if column in header else []
        for parent_column in affected_columns:
            referencing_keys = (
                key
                for key in self._keys
                if (key.parent_table, key.parent_position) == parent_column
            )
            affected_columns.extend(
                {
                    (key.child_table, key.child_position) for key in referencing_keys
                }.difference(affected_columns)
            )
        for position in {position for _, position in affected_columns}:
            is_affected = col("hoja").isin(
                *(name for name, index in affected_columns if index == position)
            )
            updated_rows = recode(
                self._rows.withColumn("new", cell(position)),
                "new",
                key_mapping,
                when(is_affected, col("new")),
            )
            self._rows = materialize(
                updated_rows.select(
                    "hoja", "fila", _replace_cell(position, col("new")).alias("celdas")
                )
            )

    def write(self, draft: Draft, strict: bool = False) -> None:
        """Write each sheet that was edited or is part of a foreign key, and new orphans to ``<book>_new_orphan``."""
        for sheet in sorted(self._involved):
            if header := self.sheets.header(self.book, sheet):
                cells = (
                    cell(position).alias(name)
                    for position, name in enumerate(column_names(header))
                )
                sheet_df = self._rows.filter(col("hoja") == sheet).select(
                    "fila", *cells
                )
                draft.write(
                    resolve_sheet_table_name(self.sheets, self.book, sheet), sheet_df
                )
        draft.write(
            f"{self.book}_new_orphan",
            self._orphans(self._rows).subtract(self._orphans(self._original)),
        )
        if strict:
            raise_on_violations(draft[f"{self.book}_new_orphan"], lit(True))

    def outcome(self) -> DataFrame:
        """Return each row of the involved sheets with its final ``cells`` and ``action``: deleted, updated or kept."""
        final_rows = self._rows.withColumnRenamed("celdas", "cells")
        rows = self._original.filter(col("hoja").isin(*self._involved)).join(
            final_rows, ["hoja", "fila"], "left"
        )
        is_updated = col("cells") != col("celdas")
        action = (
            when(isnull("cells"), "deleted")
            .when(is_updated, "updated")
            .otherwise("kept")
        )
        return rows.select(
            lit(self.book).alias("libro"),
            "hoja",
            "fila",
            action.alias("action"),
            "cells",
        )

    def _ends(self, df: DataFrame, side: str) -> DataFrame:
        """Return each row once per foreign ``key`` for which it has a non-null ``value`` on the given side."""
        foreign_keys = create_local_dataframe(
            df.sparkSession, self._keys, FOREIGN_KEYS_SCHEMA
        ).withColumnRenamed(f"{side}_table", "hoja")
        key_values = df.join(foreign_keys, "hoja").withColumn(
            "value", cell(col(f"{side}_position"))
        )
        return key_values.filter(isnotnull("value")).select(*df.columns, "key", "value")

    def _orphans(self, df: DataFrame) -> DataFrame:
        parents = self._ends(df, "parent").select("key", "value")
        children = with_match_flag(
            self._ends(df, "child"), ["key", "value"], parents, "found"
        )
        return children.filter("NOT found").select("key", "hoja", "fila")


def sheet_cascade(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    topics: Sequence[str] = ("1",),
    strict: bool = False,
) -> DataFrame:
    """Delete inactive groups and retired glossary ``topics`` from the sheets, and merge committees that share a slug."""
    sheets = RawData(spark, source).sheets
    main_edit = WorkbookEdit(sheets, "main")
    glossary_edit = WorkbookEdit(sheets, "glossary")
    main_edit.delete("parliamentary_group", "active", ["FALSE"])
    glossary_edit.delete("glossary_topic", "topic_id", topics)
    committees = main_edit.remaining("committee", ["committee_slug", "committee_id"])
    id_mapping = lookup(committees, "committee_slug", committees, "smallest").drop(
        "committee_slug"
    )
    main_edit.change_keys("committee", "committee_id", id_mapping)

    other_books_with_keys = sheets.header_rows.filter(
        (col("hoja") == "foreign_keys")
        & ~col("libro").isin(main_edit.book, glossary_edit.book)
    )
    noop_edits = [
        WorkbookEdit(sheets, book)
        for (book,) in other_books_with_keys.select("libro").collect()
    ]
    with Warehouse(spark, target).draft() as draft:
        main_edit.write(draft, strict)
        glossary_edit.write(draft, strict)
    return union_by_name(
        edit.outcome() for edit in (main_edit, glossary_edit, *noop_edits)
    )


def _replace_cell(position: int, value: Column) -> Column:
    return transform(
        "celdas", lambda text, index: when(index == position, value).otherwise(text)
    )
