"""Exact per-group medians that scale to large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, percentile_approx, when

from curul.operators.joins import opaque_join_key, aggregate_by_key

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the median of the non-null values per non-null key as a double, averaging the middle pair for even counts.

    Spark's ``median`` collects a group's distinct values in one task. This function first bounds the median with a
    quantile sketch. Values are clamped to those bounds, which preserves the median, so only the values within
    them, about ``8 / accuracy`` of the group, are sorted together. The input is scanned twice.
    """
    values = df.select(key, value_col).filter(col(value_col).isNotNull())
    margin = min(4 / accuracy, 0.5)
    bounds = aggregate_by_key(
        values,
        [key],
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
        count("*").alias("_size"),
    )
    # Skip clamping for groups smaller than the sketch: the margin can be less than one row and it saves no work.
    clamped = least(greatest(value_col, col("_bracket")[0]), col("_bracket")[1])
    histogram_value = when(col("_size") > accuracy, clamped).otherwise(col(value_col))
    with_bounds = values.join(bounds, key, "left")
    histogram = with_bounds.groupBy(
        opaque_join_key(key).alias(key), "_size", histogram_value.alias(value_col)
    ).count()
    cumulative = histogram.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(key).orderBy(value_col))
    )
    lower = F.min(when(col("_rank") * 2 >= col("_size"), col(value_col)))
    upper = F.min(when(col("_rank") * 2 > col("_size"), col(value_col)))
    return cumulative.groupBy(key).agg(
        ((lower + upper).cast("double") / 2).alias(output_col)
    )
