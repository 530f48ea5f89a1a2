"""Manually maintained spreadsheets, stored as one array of string cells per row. Row 1 of a sheet is its header."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit

from curul.functions.text import empty_to_null

# Editors keep their data in columns A to Z; anything further right is a private note.
MAX_COLUMNS = 26

# Sheets that the load jobs read by name, from the ``main`` and ``files`` workbooks.
LOOKUP_SHEETS = ("legislature", "committee", "bill_status", "parliamentary_group")
DICTIONARY_SHEETS = ("table_names", "column_names")
FILE_SHEETS = (
    "location",
    "corrections",
    "patches",
    "vacancy_parties",
    *DICTIONARY_SHEETS,
)


def cell(index: Column | int) -> Column:
    """Return the cell at a zero-based index of a sheet row, or null if the row is too short or the cell is ``''``."""
    return empty_to_null(get("celdas", index))


def column_names(header: Sequence[str | None]) -> list[str]:
    """Return unique column names for a header, generating replacements for blank and duplicate titles."""
    names: list[str] = []
    used_names = {"fila"}
    for position, title in enumerate(header, 1):
        name = title or f"column_{position}"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        names.append(name)
    return names


class Workbooks:
    """Reader for all workbook sheets, from rows of ``libro`` (workbook), ``hoja`` (sheet), ``fila`` and ``celdas``."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self.data_rows = rows.filter(col("fila") > 1)
        self.header_rows = rows.filter(col("fila") == 1).select(
            "libro", "hoja", F.slice("celdas", 1, MAX_COLUMNS).alias("header")
        )
        self._headers: dict[tuple[str, str], list[str] | None] = {}

    def header(self, workbook: str, sheet: str) -> list[str] | None:
        """Return a sheet's header, or None if the sheet does not exist."""
        if (workbook, sheet) not in self._headers:
            if sheet in {"main": LOOKUP_SHEETS, "files": FILE_SHEETS}.get(workbook, ()):
                rows = [
                    row
                    for row in self._usual_settings
                    if (row.libro, row.hoja, row.fila) == (workbook, sheet, 1)
                ]
            else:
                rows = self._rows.filter(
                    _in_sheets(workbook, [sheet]) & (col("fila") == 1)
                ).take(1)
            self._headers[workbook, sheet] = (
                rows[0].celdas[:MAX_COLUMNS] if rows else None
            )
        return self._headers[workbook, sheet]

    def titled(self, workbook: str, sheet: str, title: str) -> Column:
        """Return the cell in the first column with this title, or null if the title is not in the header."""
        header = self.header(workbook, sheet) or []
        return (
            cell(header.index(title)) if title in header else lit(None).cast("string")
        )

    def table(
        self, workbook: str, sheet: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a sheet's data rows as ``fila`` plus the given string columns (by default, all header columns).

        Ragged rows are padded or truncated. A requested column that is missing from the header is null.
        """
        header = self.header(workbook, sheet) or []
        if columns is None:
            cells = [
                cell(index).alias(name)
                for index, name in enumerate(column_names(header))
            ]
        else:
            cells = [self.titled(workbook, sheet, name).alias(name) for name in columns]
        return self.data_rows.filter(_in_sheets(workbook, [sheet])).select(
            "fila", *cells
        )

    def setting(self, sheet: str, columns: Sequence[str]) -> DataFrame:
        """Return a settings sheet's rows from all workbooks. The layout is fixed, so columns are read by position."""
        cells = [cell(index).alias(name) for index, name in enumerate(columns)]
        return self.data_rows.filter(col("hoja") == sheet).select(
            "libro", "fila", *cells
        )

    def ids(self, sheet: str, key: str = "slug") -> DataFrame:
        """Return the key (the slug by default) and id of each row of a lookup sheet in the main workbook."""
        return self.table("main", sheet, [f"{sheet}_{key}", f"{sheet}_id"]).drop("fila")

    def corrections(self, kind: str) -> DataFrame:
        """Return the ``old_value`` and ``new_value`` of the manual corrections of the given kind."""
        corrections_df = self.table(
            "files", "corrections", ["kind", "old_value", "new_value"]
        )
        return corrections_df.filter(col("kind") == kind).select(
            "old_value", "new_value"
        )

    def dictionary(self, sheet: str) -> dict[str, str]:
        """Map each ``old_name`` in ``table_names`` or ``column_names`` to its smallest ``new_name``."""
        header = self.header("files", sheet) or []
        renames = {}
        if "old_name" in header and "new_name" in header:
            for row in (
                row
                for row in self._usual_settings
                if row.hoja == sheet and row.fila > 1
            ):
                old, new = (
                    dict(enumerate(row.celdas)).get(header.index(title))
                    for title in ("old_name", "new_name")
                )
                if old and new:
                    renames[old] = min(new, renames.get(old, new))
        return renames

    def locations(self) -> DataFrame:
        """Return the electoral districts."""
        return self.table(
            "files", "location", ["ubigeo", "location_name", "lat", "lng", "seats"]
        )

    @cached_property
    def _usual_settings(self) -> list[Row]:
        """Collect the sheet headers and name mappings needed to build the load plans, in a single action."""
        is_header = (
            _in_sheets("main", LOOKUP_SHEETS) | _in_sheets("files", FILE_SHEETS)
        ) & (col("fila") == 1)
        return self._rows.filter(
            is_header | _in_sheets("files", DICTIONARY_SHEETS)
        ).collect()


def _in_sheets(workbook: str, sheets: Sequence[str]) -> Column:
    return (col("libro") == workbook) & col("hoja").isin(*sheets)
