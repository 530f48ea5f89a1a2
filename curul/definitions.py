"""DuckDB SQL reference implementations used to verify the jobs independently.

Each job's definition is the file ``<job>.sql`` next to its module. It reads the raw tables by name and may use the
shared CTEs in ``terms.sql`` and the macros below, which accept plain column names only. Estimates and models have no
fixed expected output, so their SQL computes the exact baselines they are evaluated against.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SQL_MACROS = {
    "slug": r"""regexp_replace(rtrim(regexp_replace(
        replace(replace(replace(lower(strip_accents(regexp_replace(
            regexp_replace(@, '[\x{300}-\x{36F}''"]', '', 'g'),
            '[^A-Za-z0-9_\x{C0}-\x{17F}\x{1E9E}-]', ' ', 'g'))), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'),
        '[^a-z0-9_-]+', '-', 'g'), '-'), '^-', '')""",
    "valid_date": r"""CASE WHEN regexp_full_match(@, '\d{4}-\d{2}-\d{2}') AND @ >= '0001'
        THEN try_cast(@ AS DATE) END""",
    "valid_time": r"CASE WHEN regexp_full_match(@, '\d\d:[0-5]\d:[0-5]\d') AND @ < '24' THEN @ END",
    "valid_number": r"CASE WHEN regexp_full_match(@, '\d{1,18}') THEN try_cast(@ AS BIGINT) END",
    "money": r"""CASE WHEN @ LIKE 'No%' THEN 0::DECIMAL(12, 2)
        WHEN regexp_full_match(replace(@, ',', ''), ' *-?\d+(\.\d+)? *')
        THEN try_cast(replace(@, ',', '') AS DECIMAL(12, 2)) END""",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)")


def read_sql(path: Path | str) -> str:
    """Load a SQL file from this package as one self-contained statement, with shared CTEs and expanded macros."""
    shared_ctes, query = (
        (Path(__file__).parent / name).read_text(encoding="utf-8")
        for name in ("terms.sql", path)
    )
    statement = f"{shared_ctes}SELECT * FROM (\n{query}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({SQL_MACROS[match[1]].replace('@', match[2])})", statement
    )


def sql_definition(job: Callable, suffix: str = "") -> str | None:
    """Return the reference SQL that produces the same rows as the job, or None if it has no SQL equivalent.

    For jobs that generate row ids, the definition omits the ids and uses the suffix ``_without_ids``.
    """
    sql_path = (
        Path(inspect.getfile(job)).resolve().with_name(f"{job.__name__}{suffix}.sql")
    )
    return read_sql(sql_path) if sql_path.exists() else None
