"""Declarative relational constraints and the checks that report their violations.

Every report starts with ``table_name``, ``column_name``, ``rule``, ``checked`` and ``violations`` and has one row
per constraint, even for an empty table. Constraints of the same type share their scans and shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from curul.functions.columns import quoted_column
from curul.functions.measures import null_to_zero
from curul.operators.joins import union_by_name
from curul.sources.literals import create_local_dataframe
from curul.sources.scratch import materialize

Tables = Mapping[str, DataFrame]
Parser = Callable[[Column], Column]

REPORT_COLUMNS = ("table_name", "column_name", "rule", "checked", "violations")
MAX_REPORTED_FINDINGS = 10

# Weight column of a pre-aggregated table: the number of source rows that each row represents.
ROWS = "_rows"


class ValidationError(Exception):
    """Raised when validation fails in strict mode. ``findings`` holds the first failing rows of the report."""

    def __init__(self, message: str, findings: Sequence[Row] = ()):
        super().__init__(message)
        self.findings = findings


@dataclass(frozen=True, eq=False)
class ValueRule:
    """A row-level constraint, violated by rows that match both ``applies`` and ``broken``.

    ``culprit`` names the column whose value is reported for a violation.
    """

    table: str
    column: str
    rule: str
    applies: Column
    broken: Column
    culprit: str


@dataclass(frozen=True)
class Key:
    """The key columns of a table, with an optional ``parser`` applied before comparison."""

    table: str
    columns: str | tuple[str, ...]
    parser: Parser | None = None

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the key's columns."""
        return (self.columns,) if isinstance(self.columns, str) else self.columns

    @property
    def values(self) -> list[Column]:
        """The column expressions used to compare keys."""
        return [
            self.parser(quoted_column(name)) if self.parser else quoted_column(name)
            for name in self.names
        ]


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. Keys containing a null are violations if ``primary`` is set, and exempt otherwise."""

    key: Key
    primary: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A referential integrity constraint: every child key without nulls must exist in the parent."""

    child: Key
    parent: Key


Constraint = ValueRule | Unique | ForeignKey


def not_null(
    table: str, column: str, given: str | None = None, culprit: str | None = None
) -> ValueRule:
    """Require the column to be non-null in every row, or only in rows where the column ``given`` is non-null.

    For an id resolved by a lookup, ``culprit`` names the lookup key column.
    """
    applies = quoted_column(given).isNotNull() if given else lit(True)
    return ValueRule(
        table,
        column,
        "not_null",
        applies,
        quoted_column(column).isNull(),
        culprit or given or column,
    )


def parseable(table: str, column: str, rule: str, parser: Parser) -> ValueRule:
    """Require every non-null value of the column to parse successfully."""
    return ValueRule(
        table,
        column,
        rule,
        quoted_column(column).isNotNull(),
        parser(quoted_column(column)).isNull(),
        column,
    )


def max_length(table: str, column: str, limit: int) -> ValueRule:
    """Require every value to be at most ``limit`` code points long."""
    return ValueRule(
        table,
        column,
        "length",
        quoted_column(column).isNotNull(),
        char_length(quoted_column(column)) > limit,
        column,
    )


def check(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Check constraints of any type and return a combined report."""
    checkers = {
        ValueRule: check_values,
        Unique: check_unique,
        ForeignKey: check_foreign_keys,
    }
    by_kind = {
        kind: [item for item in constraints if isinstance(item, kind)]
        for kind in checkers
    }
    return union_by_name(
        checkers[kind](tables, items).select(*REPORT_COLUMNS)
        for kind, items in by_kind.items()
        if items
    )


def check_values(tables: Tables, rules: Sequence[ValueRule]) -> DataFrame:
    """Check value rules with one scan per table."""

    def check_table(table: str) -> DataFrame:
        df = tables[table]
        rule_metrics = [
            struct(
                *_labels(rule),
                null_to_zero(F.sum(when(rule.applies, _row_weight(df)))).alias(
                    "checked"
                ),
                null_to_zero(
                    F.sum(when(rule.applies & rule.broken, _row_weight(df)))
                ).alias("violations"),
            )
            for rule in rules
            if rule.table == table
        ]
        return df.agg(array(*rule_metrics).alias("findings")).select(inline("findings"))

    return union_by_name(map(check_table, dict.fromkeys(rule.table for rule in rules)))


def find_invalid_values(tables: Tables, rules: Sequence[ValueRule]) -> DataFrame:
    """Return each ``value`` that violates a rule, with its ``row_count``, so that an editor can correct it."""
    violations = union_by_name(
        tables[rule.table]
        .filter(rule.applies & rule.broken)
        .select(
            *_labels(rule), quoted_column(rule.culprit).cast("string").alias("value")
        )
        for rule in rules
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


def check_unique(tables: Tables, constraints: Sequence[Unique]) -> DataFrame:
    """Check unique and primary keys. Adds ``null_rows``, ``repeated_keys`` and ``surplus_rows``."""
    is_complete = col("key").isNotNull()
    metrics = (
        _key_counts(tables, [constraint.key for constraint in constraints])
        .groupBy("place")
        .agg(
            F.sum("rows").alias("checked"),
            F.sum(when(~is_complete, col("rows"))).alias("null_rows"),
            count_if(is_complete & (col("rows") > 1)).alias("repeated_keys"),
            F.sum(when(is_complete, col("rows") - 1)).alias("surplus_rows"),
        )
    )
    report = _label_constraint_metrics(
        metrics,
        [
            (item.key, "primary_key" if item.primary else "unique", None)
            for item in constraints
        ],
    )
    null_violations = when(col("rule") == "primary_key", col("null_rows")).otherwise(0)
    return report.withColumn("violations", col("surplus_rows") + null_violations).drop(
        "parent_table"
    )


def check_foreign_keys(tables: Tables, constraints: Sequence[ForeignKey]) -> DataFrame:
    """Check foreign keys. Adds ``parent_table`` and ``missing_keys``, the number of distinct orphaned keys."""
    parents = list(dict.fromkeys(constraint.parent for constraint in constraints))
    parent_indices = lit(
        [parents.index(constraint.parent) for constraint in constraints]
    )
    child_keys = _key_counts(
        tables, [constraint.child for constraint in constraints]
    ).filter(col("key").isNotNull())
    parent_keys = _key_counts(tables, parents).select(
        col("place").alias("parent"), "key", lit(True).alias("found")
    )
    is_orphaned = col("found").isNull()
    metrics = (
        child_keys.withColumn("parent", parent_indices[col("place")])
        .join(parent_keys, ["parent", "key"], "left")
        .groupBy("place")
        .agg(
            F.sum("rows").alias("checked"),
            F.sum(when(is_orphaned, col("rows"))).alias("violations"),
            count_if(is_orphaned).alias("missing_keys"),
        )
    )
    return _label_constraint_metrics(
        metrics, [(fk.child, "foreign_key", fk.parent.table) for fk in constraints]
    )


def raise_on_violations(report: DataFrame, fail_when: Column | None = None) -> None:
    """Raise :class:`ValidationError` if any report row matches ``fail_when``, which defaults to ``violations > 0``."""
    findings = report.filter(
        col("violations") > 0 if fail_when is None else fail_when
    ).take(MAX_REPORTED_FINDINGS)
    if findings:
        raise ValidationError(
            f"checks failed, among them: {[row.asDict() for row in findings]}", findings
        )


def enforce_checks(
    report: DataFrame, strict: bool, fail_when: Column | None = None
) -> DataFrame:
    """Return the report. In strict mode, materialize it first and raise if any check failed."""
    if strict:
        report = materialize(report)
        raise_on_violations(report, fail_when)
    return report


def _labels(rule: ValueRule) -> list[Column]:
    return [
        lit(label).alias(name)
        for label, name in zip((rule.table, rule.column, rule.rule), REPORT_COLUMNS)
    ]


def _row_weight(df: DataFrame) -> Column:
    return col(ROWS) if ROWS in df.columns else lit(1).cast("bigint")


def _key_counts(tables: Tables, keys: Sequence[Key]) -> DataFrame:
    """Count the ``rows`` per value of each key. ``place`` is the key's index; values containing a null become null.

    Each table is scanned once, and values are cast to strings so that keys with different schemas share one shuffle.
    """
    part_cols = [
        f"part_{position}" for position in range(max(len(key.names) for key in keys))
    ]

    def build_key_columns(key_idx: int, key: Key) -> list[Column]:
        values = zip_longest(part_cols, key.values, fillvalue=lit(None))
        return [
            lit(key_idx).alias("place"),
            *(value.cast("string").alias(part) for part, value in values),
        ]

    def select_keys(name: str) -> DataFrame:
        df = tables[name]
        projections = [
            build_key_columns(i, key) for i, key in enumerate(keys) if key.table == name
        ]
        columns = (
            projections[0]
            if len(projections) == 1
            else [inline(array(*map(struct, projections)))]
        )
        return df.select(*columns, _row_weight(df).alias("rows"))

    keys_df = union_by_name(map(select_keys, dict.fromkeys(key.table for key in keys)))
    non_null_parts = array_compact(array(*part_cols))
    is_complete = (
        size(non_null_parts) == lit([len(key.names) for key in keys])[col("place")]
    )
    counts = keys_df.groupBy("place", *part_cols).agg(F.sum("rows").alias("rows"))
    # Referencing the count stops a downstream filter on the key from being pushed down and evaluated on every row.
    return counts.select(
        "place",
        when(is_complete & (col("rows") > 0), non_null_parts).alias("key"),
        "rows",
    )


def _label_constraint_metrics(
    metrics: DataFrame, constraints: Sequence[tuple[Key, str, str | None]]
) -> DataFrame:
    """Join constraint labels to their metrics on ``place``, filling in zeros for constraints that checked no rows."""
    labels = create_local_dataframe(
        metrics.sparkSession,
        [
            (i, key.table, ", ".join(key.names), *rest)
            for i, (key, *rest) in enumerate(constraints)
        ],
        "place int, table_name string, column_name string, rule string, parent_table string",
    )
    zero_filled = {
        name: null_to_zero(name) for name in metrics.columns if name != "place"
    }
    return labels.join(metrics, "place", "left").withColumns(zero_filled)
