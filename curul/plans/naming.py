"""Map working table and column names to their published names.

Jobs use fixed working names: English names for tables and source names for columns. The editor-maintained sheets
``table_names`` and ``column_names`` define the names that database consumers see, and are applied on write.
"""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from curul.functions.columns import quoted_column
from curul.operators.renaming import without_collisions
from curul.sources.raw import RawData
from curul.sources.warehouse import Draft, Warehouse
from curul.sources.workbooks import LOOKUP_SHEETS, Workbooks

logger = logging.getLogger(__name__)

# Tables that are keyed by their source name in the ``table_names`` mapping.
SOURCE_NAMES = {
    "congressperson": "candidato",
    "bill": "proyecto_ley",
    "tracking": "seguimiento",
    "authorship": "firmante",
    "plenary_session": "plenos",
}
# Working names of all tables that the name mappings apply to.
MART_TABLES = (
    *SOURCE_NAMES,
    *(
        "location",
        "extra_data",
        "data_ec",
        "judgment_ec",
        "dirty_lists",
        "affiliation",
        "electoral_process",
    ),
    *(
        "education",
        "experience",
        "income",
        "goods_movable",
        "goods_immovable",
        "judgment_civil",
        "judgment_penal",
    ),
    *(
        "other_declaration",
        "declaration_report",
        "unreadable_amount",
        "party_history_rejected",
        "grouped_initiative",
    ),
    *(
        f"{kind}_{suffix}"
        for kind in ("attendance", "voting", "other")
        for suffix in ("in_session", "result", "parliamentary_group", "congressperson")
    ),
    *("attendance_congressperson_metrics", "attendance_parliamentary_group_metrics"),
)
# Suffixes of counter and report tables, which are not renamed.
REPORT_SUFFIXES = (
    "_counter",
    "_checks",
    "_findings",
    "_report",
    "_rejected_row",
    "_new_orphan",
)

_WORKING_NAME_KEY = "working_name"


class RenamingWarehouse(Warehouse):
    """A warehouse whose drafts apply the name mappings when publishing the :data:`MART_TABLES`.

    Renames that would cause a table name collision, or a column name collision within a table, are skipped with a
    warning.
    """

    def __init__(self, raw: RawData, folder: str | None = None):
        super().__init__(raw.spark, folder)
        self.table_names = resolve_mart_table_names(raw.sheets)
        self.column_names = raw.sheets.dictionary("column_names")

    def published_name(self, table: str) -> str:
        """Return the published name for a table's working name."""
        return self.table_names.get(table, table)

    def draft(self) -> Draft:
        """Start a draft that reads and writes tables by their working names."""
        return _RenamingDraft(self)


def resolve_mart_table_names(sheets: Workbooks) -> dict[str, str]:
    """Map each of the :data:`MART_TABLES` to its published name."""
    renames = {
        old: new
        for old, new in sheets.dictionary("table_names").items()
        if not new.endswith(REPORT_SUFFIXES)
    }
    return _resolve_name_conflicts(
        {name: renames.get(SOURCE_NAMES.get(name, name), name) for name in MART_TABLES},
        LOOKUP_SHEETS,
    )


def resolve_sheet_table_name(sheets: Workbooks, book: str, sheet: str) -> str:
    """Return a sheet's target table name: the sheet name, or ``<book>__<sheet>`` if that name is reserved.

    Mart table and report names are reserved for the marts, ``glossary`` and ``glossary_*`` for the glossary workbook,
    and all other names for ``main``.
    """
    is_mart_name = sheet.endswith(REPORT_SUFFIXES) or sheet in (
        *MART_TABLES,
        *sheets.dictionary("table_names").values(),
    )
    owner_book = "glossary" if sheet.partition("_")[0] == "glossary" else "main"
    is_available = sheet in LOOKUP_SHEETS or not (is_mart_name or "__" in sheet)
    return sheet if is_available and owner_book == book else f"{book}__{sheet}"


def to_published_names(df: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    """Rename columns to their published names, storing each working name in the column metadata."""
    resolved_names = _resolve_name_conflicts(
        {old: column_names.get(old, old) for old in df.columns}
    )
    return df.select(
        *(
            quoted_column(old).alias(new, metadata={_WORKING_NAME_KEY: old})
            for old, new in resolved_names.items()
        )
    )


def to_working_names(df: DataFrame) -> DataFrame:
    """Restore a published table's working column names from metadata, regardless of the mapping used on write."""
    return df.toDF(
        *(column.metadata.get(_WORKING_NAME_KEY, column.name) for column in df.schema)
    )


def _resolve_name_conflicts(
    renames: Mapping[str, str], reserved_names: Sequence[str] = ()
) -> dict[str, str]:
    resolved_names = without_collisions(renames, reserved_names)
    if skipped_renames := {
        old: new for old, new in renames.items() if resolved_names[old] != new
    }:
        logger.warning(
            "these renames would give two things one name, and are not applied: %s",
            skipped_renames,
        )
    return resolved_names


class _RenamingDraft(Draft):
    warehouse: RenamingWarehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(name)
        return to_working_names(
            super().__getitem__(self.warehouse.published_name(name))
        )

    def __contains__(self, name: object) -> bool:
        has_name_collision = (
            name not in MART_TABLES and name in self.warehouse.table_names.values()
        )
        return not has_name_collision and super().__contains__(
            self.warehouse.published_name(name)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition: Column | str | None = None,
        keep: Collection[str] = (),
    ) -> None:
        if name in MART_TABLES:
            df = to_published_names(df, self.warehouse.column_names)
        super().write(self._claim(name), df, partition, keep)

    def write_split(
        self, df: DataFrame, column: str, tables: Mapping[str, str], default_table: str
    ) -> None:
        renamed_df = to_published_names(df, self.warehouse.column_names)
        tables = {value: self._claim(name) for value, name in tables.items()}
        super().write_split(
            renamed_df,
            renamed_df.columns[df.columns.index(column)],
            tables,
            self._claim(default_table),
        )

    def _claim(self, name: str) -> str:
        """Return the name to write a table under, dropping any stale copy published under its working name."""
        if name in MART_TABLES and name not in self.warehouse.table_names.values():
            self.drop(name)
        return self.warehouse.published_name(name)
