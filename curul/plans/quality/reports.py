"""Validate the raw tables against the declared types, unique keys and foreign keys. Violations raise in strict mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curul.operators.constraints import (
    check_foreign_keys,
    check_unique,
    check_values,
    enforce_checks,
)
from curul.plans.quality.rules import (
    COLUMN_TYPES,
    RELATIONS,
    UNIQUE_KEYS,
    type_rules,
    with_locations,
)
from curul.sources.raw import RawData


def strict_cast_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the raw values that violate the declared column types and lengths."""
    return enforce_checks(
        check_values(RawData(spark, source), type_rules(*COLUMN_TYPES)), strict
    )


def key_constraint_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Check the primary keys and the lookup keys that are assumed to be unique."""
    report = check_unique(
        with_locations(RawData(spark, source)), list(UNIQUE_KEYS.values())
    ).select(
        lit(list(UNIQUE_KEYS))[col("place")].alias("check_name"),
        col("checked").alias("row_count"),
        "null_rows",
        "repeated_keys",
        "surplus_rows",
        "violations",
    )
    return enforce_checks(report, strict)


def foreign_key_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the orphaned child rows for each foreign key between the raw tables."""
    report = check_foreign_keys(
        with_locations(RawData(spark, source)), RELATIONS
    ).select(
        col("table_name").alias("child_table"),
        "parent_table",
        "checked",
        "violations",
        "missing_keys",
    )
    return enforce_checks(report, strict)
