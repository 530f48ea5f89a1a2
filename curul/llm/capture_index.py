"""Web archive capture index, ordered by URL key and timestamp using an external merge sort.

Each task that reads archives sorts its captures into a run. The runs are range-partitioned on key boundaries that Spark
samples, and each partition merges its slices of the runs with a loser tree. The sort key includes the record's path
and offset, so even a single URL's history can be spread across as many partitions as needed.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    spark_partition_id,
    split,
    substr,
    substring_index,
    when,
)

from curul.llm.arrays import iter_key_runs
from curul.llm.tables import AliasedFrame, group_count, materialise, with_position
from curul.operators.joins import aggregate_by_key

CAPTURES_PER_RANGE = 100_000
TIMESTAMP_DIGITS = 14
# Captures the host, non-default port and path with query. The scheme, user info, leading "www." and default ports
# are skipped because they do not distinguish pages.
URL_PATTERN = r"(?s)^[^:/?#]*://(?:[^/?#]*@)?(?:www\.)?([^/?#]*?)(?::80|:443|(:\d+))?([/?][^#]*)?(?:#.*)?\z"

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Canonicalise a URL to SURT form, ``org,example)/path?a=1&b=2``, so that a site's pages sort together.

    Ignores case, fragment and query parameter order. Non-URL text is used as its own key, and null becomes ``''``.
    """
    url = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3)
    )
    path = substring_index(path_and_query, "?", 1)
    query = regexp_extract(path_and_query, r"(?s)\?(.*)", 1)
    sorted_query = when(query != "", array_join(sort_array(split(query, "&")), "&"))
    host_prefix = concat(array_join(reverse(split(host, r"\.")), ","), port, lit(")/"))
    key = concat(host_prefix, concat_ws("?", substr(path, lit(2)), sorted_query))
    return when(url.rlike(URL_PATTERN), key).otherwise(url)


def build_capture_index(
    records_df: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index web archive records by ``url``, ``captured_at``, ``path`` and ``offset``.

    Adds ``url_key``, a 14-digit ``timestamp``, ``position`` (0-based global row number ordered by those two),
    ``capture`` (1-based sequence number within the URL's history) and ``captures`` (total for that URL).

    Ties are broken by path and offset, and nulls sort first. Duplicates are kept, and empty input gives empty output.
    Other columns pass through unless an output column has the same name.
    """
    aliased = AliasedFrame(records_df)
    digits = regexp_replace(
        coalesce(aliased["captured_at"].cast("string"), lit("")), r"\D", ""
    )
    keyed_df = aliased.frame.withColumns(
        {
            "url_key": url_key(aliased["url"]),
            "timestamp": rpad(digits, TIMESTAMP_DIGITS, "0"),
        }
    )
    location_cols = coalesce(aliased["path"], lit("")), lpad(
        aliased["offset"].cast("string"), 19, "0"
    )
    keyed_df = keyed_df.withColumn(
        "sort_key", concat_ws(" ", "url_key", "timestamp", *location_cols)
    )
    runs_df = keyed_df.sortWithinPartitions("sort_key")
    runs_df = materialise(
        runs_df.withColumns(
            {"run": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
    )

    n_partitions = group_count(
        records_df.sparkSession, runs_df.count(), captures_per_range
    )
    partitioned_df = runs_df.repartitionByRange(
        n_partitions, "sort_key", "turn"
    ).sortWithinPartitions("turn")
    index_df = with_position(
        partitioned_df.mapInArrow(_merge_range, runs_df.schema).drop(
            "sort_key", "run", "turn"
        )
    )

    url_stats_df = aggregate_by_key(
        index_df,
        ["url_key"],
        F.min("position").alias("first"),
        count("*").alias("captures"),
    )
    index_df = index_df.join(url_stats_df, "url_key").withColumn(
        "capture", col("position") - col("first") + 1
    )
    return aliased.restore(
        index_df, ["url_key", "timestamp", "position", "capture", "captures"]
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge ascending runs using a loser tree, with one comparison per level per item. Earlier runs win ties.

    Each internal node stores the loser of its comparison. When the winning run advances, its next item is compared
    only with the losers on its path to the root.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)
    sentinel = object()

    def next_entry(run_index: int) -> tuple:
        item = next(iterators[run_index], sentinel)
        return (True, None, run_index) if item is sentinel else (False, item, run_index)

    if not n_runs:
        return
    winners = [None] * n_runs + [next_entry(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_index = winners[1]
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = (n_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffer := list(batches):
        table = pa.Table.from_batches(buffer)
        entries = list(zip(table["sort_key"].to_pylist(), range(len(table))))
        merged = merge_runs(
            [
                entries[run_slice]
                for _, run_slice in iter_key_runs(table["run"].to_numpy())
            ]
        )
        yield from table.take([row_index for _, row_index in merged]).to_batches()
