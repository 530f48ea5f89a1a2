"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from curul.operators.joins import lookup, aggregate_by_key, recode
from curul.sources.scratch import materialize, materialize_with_size

# Batch size for path compression within a task.
EDGES_PER_BATCH = 500_000
# Target stored size per partition. Coalescing the shrinking edge set lets each task compress more paths locally.
BYTES_PER_TASK = 1 << 20


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    ``nodes`` has one column of distinct values; ``edges`` has two columns that define undirected edges between them.

    Each iteration merges every node into the neighbour with the lowest hash. A star contracts in one iteration and a
    path halves, so the iteration count is logarithmic in the longest path, and each iteration processes fewer edges.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    mappings: list[DataFrame] = []
    while True:
        edges, size_bytes = materialize_with_size(
            _compress_paths(edges, len(mappings), edges_per_batch)
        )
        if edges.isEmpty():
            break
        num_partitions = 1 + size_bytes // BYTES_PER_TASK
        mappings.append(
            materialize(_select_leaders(edges, len(mappings)).coalesce(num_partitions))
        )
        merged = recode(recode(edges, "a", mappings[-1]), "b", mappings[-1]).filter(
            col("a") != col("b")
        )
        edges = (
            merged.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
            .coalesce(num_partitions)
        )
    while len(mappings) > 1:
        next_mapping = mappings.pop()
        mappings[-1] = materialize(recode(mappings[-1], "leader", next_mapping))

    if not mappings:
        return nodes.toDF("node").withColumns(
            {"component": col("node"), "size": lit(1).cast("bigint")}
        )
    components = aggregate_by_key(
        mappings[0],
        ["leader"],
        F.min("node").alias("component"),
        count("*").alias("size"),
    )
    labelled_nodes = lookup(nodes.toDF("node"), "node", mappings[0], "leader").join(
        components, "leader", "left"
    )
    return labelled_nodes.select(
        "node",
        coalesce("component", "node").alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _priority(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the node with the lowest hash among itself and its neighbours."""
    endpoints = (
        struct(_priority(name, seed).alias("priority"), col(name).alias("node"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _compress_paths(edges: DataFrame, seed: int, edges_per_batch: int) -> DataFrame:
    """Replace each batch of edges with star graphs that preserve connectivity, acting as a map-side combiner."""

    def build_star_edges(batches):
        table = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
        priorities = np.concatenate(
            [table["a_priority"].to_numpy(), table["b_priority"].to_numpy()]
        )
        node_ids = pc.unique(endpoints.take(np.argsort(priorities)))
        a, b = np.split(pc.index_in(endpoints, node_ids).to_numpy(), 2)
        root = np.arange(len(node_ids))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(node_ids)))
        return pa.record_batch(
            {"a": node_ids.take(leaves), "b": node_ids.take(root[leaves])}
        )

    def compress_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_batch):
                buffer.append(batch.slice(start, edges_per_batch))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= edges_per_batch:
                    yield build_star_edges(buffer)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield build_star_edges(buffer)

    edges_with_priority = edges.withColumns(
        {"a_priority": _priority("a", seed), "b_priority": _priority("b", seed)}
    )
    return edges_with_priority.mapInArrow(compress_partition, edges.schema)
