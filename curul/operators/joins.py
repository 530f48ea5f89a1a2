"""Lookup joins and membership tests that never add rows to the table they enrich.

A join side is broadcast only after it has been measured to be small. Otherwise Spark shuffles both sides and splits
skewed partitions (see :func:`opaque_join_key`).
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from curul.functions.columns import ColumnLike, as_column
from curul.sources.scratch import materialize

Keys = ColumnLike | Sequence[ColumnLike]

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def opaque_join_key(key: ColumnLike) -> Column:
    """Wrap a join key in an equivalent expression that the planner does not recognise as the key.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle and no later step relies
    on its partitioning. An opaque key prevents a ``groupBy`` before or after the join from sharing that partitioning.
    """
    return greatest(key, lit(None))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[ColumnLike], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, making the keys opaque so that the result can be joined to a skewed table."""
    aggregated = df.groupBy(*keys).agg(*aggregates)
    return aggregated.withColumns(
        {name: opaque_join_key(name) for name in aggregated.columns[: len(keys)]}
    )


def lookup(df: DataFrame, on: Keys, lookup_df: DataFrame, output_col: str) -> DataFrame:
    """Add the minimum value in ``lookup_df`` for each row's key, or null if there is no match. Null keys never match.

    ``lookup_df`` must contain the key columns, in the order of ``on``, followed by the value column.
    """
    join_keys = [
        opaque_join_key(key) for key in ([on] if isinstance(on, ColumnLike) else on)
    ]
    key_cols = [f"_listed_{i}" for i in range(len(join_keys))]
    values_df = aggregate_by_key(
        lookup_df.toDF(*key_cols, "_value"), key_cols, F.min("_value").alias(output_col)
    )
    return df.join(
        values_df, [key == col(name) for key, name in zip(join_keys, key_cols)], "left"
    ).drop(*key_cols)


def with_match_flag(
    df: DataFrame, on: Keys, keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a non-null flag indicating whether each row's key is in ``keys_df``."""
    joined = lookup(df, on, keys_df.select("*", lit(True)), output_col)
    return joined.withColumn(output_col, col(output_col).isNotNull())


def recode(
    df: DataFrame, column: str, replacements: DataFrame, by: ColumnLike | None = None
) -> DataFrame:
    """Replace a column's values using a mapping keyed on the column itself, or on ``by`` if given.

    The mapping is applied once, not transitively. Unmatched values are unchanged.
    """
    joined = lookup(df, column if by is None else by, replacements, "_replacement")
    return joined.withColumn(column, coalesce("_replacement", column)).drop(
        "_replacement"
    )


def with_in_list_flag(
    df: DataFrame, key: ColumnLike, keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add SQL's three-valued ``key IN (keys_df)``, using an equi-join where SQL would plan a nested loop join.

    The flag is true if the key matches and false if ``keys_df`` is empty. Otherwise it is null (unknown) if the key is
    null or ``keys_df`` contains a null, and false if not.
    """
    contains_null = (
        keys_df.toDF("_listed").agg(F.max(col("_listed").isNull().cast("int"))).scalar()
    )
    # An empty keys_df makes this sum null, so every row evaluates to false rather than unknown.
    is_unknown = contains_null + as_column(key).isNull().cast("int") > 0
    flagged = with_match_flag(df, key, keys_df, output_col)
    return flagged.withColumn(
        output_col, when(col(output_col), True).when(is_unknown, None).otherwise(False)
    )


def with_retention_flag(
    df: DataFrame, key: ColumnLike, keys_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a flag indicating whether :func:`delete_not_in` would retain each row."""
    return with_in_list_flag(df, key, keys_df, output_col).withColumn(
        output_col, coalesce(output_col, lit(True))
    )


def delete_not_in(df: DataFrame, key: ColumnLike, keys_df: DataFrame) -> DataFrame:
    """Drop rows using the semantics of SQL's ``DELETE ... WHERE key NOT IN (keys_df)``.

    A null in ``keys_df`` retains every row, and an empty ``keys_df`` retains none. Null keys are otherwise retained.
    """
    return (
        with_retention_flag(df, key, keys_df, "_survives")
        .filter("_survives")
        .drop("_survives")
    )


def derive_on_distinct_values(
    df: DataFrame,
    values_df: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute ``derive(df)`` once per distinct value and broadcast the result.

    ``derive`` must add columns that depend on a single column. ``values_df`` must contain only that column and cover
    all its values in ``df``. This avoids repeated work, such as slugifying the same name in hundreds of rows. If the
    derived values exceed ``max_bytes`` uncompressed, ``derive`` is applied directly to ``df`` instead, which is
    cheaper than a shuffle join.
    """
    (column,) = values_df.columns
    derived = materialize(
        derive(values_df.distinct()).withColumnRenamed(column, "_distinct")
    )
    size_bytes = derived.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes > max_bytes:
        return derive(df)
    return df.join(
        broadcast(derived), col(column).eqNullSafe(col("_distinct")), "left"
    ).drop("_distinct")
