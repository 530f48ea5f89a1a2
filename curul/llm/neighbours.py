"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Tasks search
the trees, and Spark keeps the top k results for each query across all shards.

Query sets within a size threshold are broadcast, so the index is never shuffled. Larger sets are hash-partitioned into
blocks, and each task gets one block and a few trees. Both strategies return the same neighbours.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curul.llm.arrays import to_list_array
from curul.llm.tables import AliasedFrame, materialise, materialise_result
from curul.llm.vantage_trees import TopKSearch, build_tree, have_equal_norms
from curul.llm.vectors import to_padded_matrix, valid_vector_or_null

SHARD_BYTES = 8 << 20
BLOCK_BYTES = 16 << 20
TREES_PER_TILE = 4
MAX_BROADCAST_BYTES = 64 << 20
LEAF_SIZE = 128
# Maximum number of query vector components searched per batch, which bounds working memory.
COMPONENTS_PER_BATCH = 1 << 16


def build_index(
    embeddings: DataFrame, shard_bytes: int = SHARD_BYTES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``. The result has one row per shard and can be saved like any table.

    Rows are skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite component.
    For duplicate ids, the lexicographically smallest vector is kept. Shorter vectors are zero-padded. Other columns are
    ignored regardless of their names, and empty input produces an empty index.
    """
    if leaf_size < 2:
        raise ValueError("a leaf holds at least two points")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points = to_padded_matrix(shard["vector"])
        order, shells = build_tree(points, leaf_size)
        ids = shard["id"].combine_chunks()
        tree = {
            "ids": ids,
            "labels": order,
            "points": points[order].ravel(),
            "shells": shells.ravel(),
        }
        list_columns = {
            name: to_list_array(values, np.array([len(values)]))
            for name, values in tree.items()
        }
        return pa.table(
            {"shard": shard["group"][:1], "leaf_size": [leaf_size], **list_columns}
        )

    def build_trees() -> DataFrame:
        shards, _ = _partition_vectors(embeddings, shard_bytes)
        ids_ddl = f"ids array<{shards.schema['id'].dataType.simpleString()}>"
        tree_ddl = "labels array<bigint>, points array<double>, shells array<double>"
        return shards.groupBy("group").applyInArrow(
            build_shard_tree, f"shard bigint, leaf_size bigint, {ids_ddl}, {tree_ddl}"
        )

    return materialise_result(embeddings.sparkSession, build_trees)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The search is exact when the approximation ``factor`` is 1. A larger factor speeds it up by pruning subtrees that
    cannot contain a point ``factor`` times closer than the current k-th neighbour, so the k-th result is at most
    ``factor`` times farther than the true one. This only bounds the scores for vectors of equal norm, so shards with
    unequal norms are always searched exactly.

    Queries use the same columns and validation rules as indexed rows. A query never matches its own id, and ties go to
    the smaller id. If there are fewer than ``k`` candidates, all are returned. An empty index or query set returns no
    rows.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the factor are at least 1")

    query_blocks, block_count = _partition_vectors(queries, block_bytes)
    query_id_type = query_blocks.schema["id"].dataType
    vec_id_type = index.schema["ids"].dataType.elementType
    schema = (
        StructType()
        .add("query_id", query_id_type)
        .add("vec_id", vec_id_type)
        .add("score", "double")
    )

    def search_tile(trees: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_trees(trees.to_batches(), block, k, factor), to_arrow_schema(schema)
        )

    if block_count * block_bytes <= max_broadcast_bytes:
        broadcast_queries = index.sparkSession.sparkContext.broadcast(
            query_blocks.drop("group").toArrow()
        )
        candidates = index.mapInArrow(
            lambda trees: _search_trees(trees, broadcast_queries.value, k, factor),
            schema,
        )
    else:
        candidates = _cogroup_trees_and_queries(
            index, query_blocks, block_count
        ).applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if there are none. Use it to tune ``factor``."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _partition_vectors(
    embeddings: DataFrame, group_bytes: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors by id and hash-partition them into groups of about ``group_bytes``.

    Returns a DataFrame of ``id``, ``vector`` and ``group``, and the number of groups.
    """
    aliased = AliasedFrame(embeddings)
    df = aliased.frame.select(
        aliased["vec_id"].alias("id"),
        valid_vector_or_null(aliased["embedding"]).alias("vector"),
    ).dropna()
    df = materialise(df.groupBy("id").agg(F.min("vector").alias("vector")))
    total_bytes = (
        df.agg(F.count("*") * F.max(size("vector")) * np.float64().itemsize).first()[0]
        or 1
    )
    num_groups = -(-total_bytes // group_bytes)
    return df.withColumn("group", pmod(xxhash64("id"), lit(num_groups))), num_groups


def _cogroup_trees_and_queries(index: DataFrame, queries: DataFrame, block_count: int):
    """Cogroup each bucket of trees (``lane``) with each block of queries (``group``)."""

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    num_lanes = (index.agg(F.max("shard")).first()[0] or 0) // TREES_PER_TILE + 1
    # Replicate trees with a join, which streams the copies; exploding a tree would hold them all in memory at once.
    trees = index.select("shard", explode_range(block_count).alias("group")).join(
        index.hint("merge"), "shard"
    )
    trees = trees.withColumn("lane", col("shard") % num_lanes)
    queries = queries.withColumn("lane", explode_range(num_lanes))
    return trees.groupBy("lane", "group").cogroup(queries.groupBy("lane", "group"))


def _search_trees(
    trees: Iterable[pa.RecordBatch], query_table: pa.Table, k: int, factor: float
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` neighbours from each tree."""
    query_ids = query_table["id"].combine_chunks()
    queries = to_padded_matrix(query_table["vector"])
    for batch in trees:
        for tree in batch.to_struct_array():
            yield from _search_tree(tree, query_ids, queries, k, factor)


def _search_tree(
    tree: pa.StructScalar,
    query_ids: pa.Array,
    queries: np.ndarray,
    k: int,
    factor: float,
) -> Iterator[pa.RecordBatch]:
    ids, labels, points, shells = (
        tree[key].values for key in ("ids", "labels", "points", "shells")
    )
    points = points.to_numpy().reshape(len(ids), -1)
    dim = max(points.shape[1], queries.shape[1])
    factor = factor if have_equal_norms(points) else 1.0

    def zero_pad(matrix: np.ndarray) -> np.ndarray:
        return np.pad(matrix, ((0, 0), (0, dim - matrix.shape[1])))

    search = TopKSearch(
        zero_pad(points),
        labels.to_numpy(),
        shells.to_numpy().reshape(-1, 2),
        tree["leaf_size"].as_py(),
    )
    excluded_labels = pc.index_in(query_ids, ids).fill_null(-1).to_numpy()
    step = max(1, COMPONENTS_PER_BATCH // dim)
    for start in range(0, len(queries), step):
        scores, neighbours = search.run(
            zero_pad(queries[start : start + step]),
            excluded_labels[start : start + step],
            k,
            factor,
        )
        rows, cols = np.nonzero(neighbours >= 0)
        yield pa.record_batch(
            {
                "query_id": query_ids.take(start + rows),
                "vec_id": ids.take(neighbours[rows, cols]),
                "score": scores[rows, cols],
            }
        )
