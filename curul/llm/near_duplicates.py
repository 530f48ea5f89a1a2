"""Cluster near-duplicate texts into classes using ProbMinHash signatures, LSH banding and exact verification.

Texts with identical shingles are first deduplicated into one *node*. Nodes that match in a band share a *bucket*. Every
pair of nodes in a bucket is either compared or already connected, without materialising a row per pair:

1. Each node is verified within a *cohort*, a bounded partition of its largest bucket, together with that bucket's most
   central node. This merges a group of near duplicates of any size at linear cost.
2. Buckets that still contain several classes are screened by signature in bounded *tiles* (comparison groups), skipping
   pairs within the largest class. Nodes in candidate pairs are then verified, one pair of cohorts at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from curul.llm.arrays import combine_hashes, to_list_array, iter_key_runs
from curul.llm.shingles import Shingles
from curul.llm.tables import AliasedFrame, materialise, materialise_result
from curul.llm.words import texts_to_buffer, slice_batches
from curul.operators.components import connected_components
from curul.operators.joins import opaque_join_key, aggregate_by_key, recode

# Signatures may underestimate a similarity by this many standard deviations before screening would miss the pair.
SCREENING_DEVIATIONS = 4.5
# A node uses one seat (unit of cohort capacity) plus one per this many shingles, which also bounds a cohort's text size.
SHINGLES_PER_SEAT = 2000
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_slots) ** bands``: by default one in
    17,000 at the threshold, and one in four million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    cohort_seats: int = 384

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots, self.cohort_seats)
            < 1
        ):
            raise ValueError(
                "the threshold lies above 0 and at most at 1, and all sizes are positive"
            )

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots

    @property
    def promising_agreement(self) -> float:
        """The minimum number of matching signature slots for a pair to be a candidate for exact verification."""
        stddev = math.sqrt(self.slots * self.threshold * (1 - self.threshold))
        return self.slots * self.threshold - SCREENING_DEVIATIONS * stddev


def with_duplicate_class(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Transitively cluster texts whose weighted shingles meet the probability Jaccard similarity threshold.

    Adds ``class_id`` (the smallest ``doc_id`` in the class), ``class_size`` (its row count) and ``kept``, which is true
    for exactly one row per class: the first row with that id. Every match is verified on the full ``text``, regardless
    of length.

    Returns one row per input row. Repeated rows count as duplicates. Null ids sort last, so ``class_id`` is null only
    if every id in the class is null. Texts shorter than a shingle match only texts with the same words, and null, empty
    and blank texts form one class. Other columns pass through unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    rows = materialise(aliased.frame.withColumn("row", monotonically_increasing_id()))
    texts = rows.select(
        "row", aliased["doc_id"].alias("doc_id"), aliased["text"].alias("text")
    )
    duplicates = materialise_result(
        docs.sparkSession, lambda: _find_duplicate_rows(texts, config)
    )
    labelled = rows.join(duplicates, "row", "left").withColumns(
        {
            "class_id": coalesce("class_id", aliased["doc_id"]),
            "class_size": coalesce("class_size", lit(1)),
            "kept": coalesce("kept", lit(True)),
        }
    )
    return aliased.restore(labelled, ["class_id", "class_size", "kept"])


def _find_duplicate_rows(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``kept`` for each ``row`` in a class with more than one row."""
    signatures = materialise(_compute_signatures(texts, config))
    digest_nodes = aggregate_by_key(signatures, ["digest"], F.min("row").alias("node"))
    row_nodes = materialise(
        signatures.select("row", "doc_id", "digest")
        .join(digest_nodes, "digest")
        .drop("digest")
    )
    nodes = signatures.withColumnRenamed("row", "node").join(
        row_nodes.filter("row = node").select("node"), "node", "semi"
    )

    members = materialise(
        recode(row_nodes, "node", _cluster_nodes(nodes, texts, config))
    )
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "row")).alias(
        "first"
    )
    summaries = aggregate_by_key(
        members, ["node"], representative, count("*").alias("class_size")
    ).filter("class_size > 1")
    return members.join(summaries, "node").select(
        "row",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("row") == col("first.row")).alias("kept"),
    )


def _compute_signatures(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each row's ``digest``, ``buckets``, ``sketch`` (one byte per slot) and ``seats`` (cohort capacity used)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = Shingles(batch["text"], config.shingle_words)
            slots = combine_hashes(
                shingles.signatures(config.slots),
                np.arange(config.slots, dtype=np.uint64),
            )
            buckets = slots.reshape(-1, config.band_slots).sum(axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "digest": shingles.digests(),
                    "seats": 1
                    + np.bincount(shingles.owners, shingles.weights).astype(np.int64)
                    // SHINGLES_PER_SEAT,
                    "buckets": to_list_array(
                        buckets, np.full(len(batch), config.bands)
                    ),
                    "sketch": [sketch.tobytes() for sketch in slots.astype(np.uint8)],
                }
            )

    id_schema = texts.select("row", "doc_id").schema.toDDL()
    return texts.mapInArrow(
        hash_batches,
        f"{id_schema}, digest binary, seats bigint, buckets array<bigint>, sketch binary",
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Assign a ``class`` to each ``node`` that shares a bucket with another node."""
    entries = nodes.select("node", "seats", explode("buckets").alias("bucket"))
    shared_buckets = aggregate_by_key(
        entries, ["bucket"], count("*").alias("size"), F.sum("seats").alias("load")
    ).filter("size > 1")
    entries = materialise(entries.drop("seats").join(shared_buckets, "bucket"))

    largest_bucket = F.max(struct("size", "bucket", "load")).alias("home")
    assignments = entries.groupBy("node").agg(
        largest_bucket, F.sum("size").alias("centrality")
    )
    cohort = xxhash64(
        "home.bucket", _assign_lane(ceil(col("home.load") / config.cohort_seats))
    )
    assignments = assignments.select(
        "node", "centrality", col("home.bucket").alias("home"), cohort.alias("cohort")
    )
    candidates = materialise(
        assignments.join(nodes.select("node", "sketch"), "node").join(
            texts.selectExpr("row AS node", "text"), "node"
        )
    )

    classes = candidates.select("node", col("node").alias("class"))
    classes = _verify_and_merge_classes(
        classes, _build_cohort_tiles(entries, candidates), candidates, config
    )
    return _verify_and_merge_classes(
        classes,
        _build_candidate_tiles(entries, classes, candidates, config),
        candidates,
        config,
    )


def _assign_lane(lanes: Column) -> Column:
    return pmod(xxhash64("node"), lanes)


def _build_cohort_tiles(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build one tile per cohort from its nodes and its bucket's most central node, which is likely the original text."""
    central_node = F.max(struct("centrality", "node"))["node"].alias("node")
    bucket_centres = (
        entries.join(candidates.select("node", "centrality"), "node")
        .groupBy("bucket")
        .agg(central_node)
    )
    cohorts = candidates.select("cohort", col("home").alias("bucket")).distinct()
    cohort_centres = cohorts.join(bucket_centres, "bucket").select("cohort", "node")
    return (
        candidates.select("cohort", "node").union(cohort_centres).toDF("tile", "node")
    )


def _build_candidate_tiles(
    entries: DataFrame, classes: DataFrame, candidates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Build one tile per pair of cohorts from the nodes whose signature is similar to one in another class."""
    entries = entries.select("bucket", "node").join(classes, "node")
    class_sizes = entries.groupBy("bucket", "class").count()
    largest_class = F.max(struct("count", "class"))
    bucket_stats = class_sizes.groupBy("bucket").agg(
        largest_class.alias("main"), F.sum("count").alias("all")
    )
    lane_counts = bucket_stats.filter("main.count < all").select(
        opaque_join_key("bucket").alias("bucket"),
        col("main.class").alias("main"),
        ceil((col("all") - col("main.count")) / config.cohort_seats).alias(
            "stray_lanes"
        ),
        ceil(col("main.count") / config.cohort_seats).alias("main_lanes"),
    )
    # Hash-partition each bucket into lanes. Minority classes use the first lanes, which are paired with every lane.
    # The largest class uses the remaining lanes, which are paired only with the minority lanes.
    is_minority = col("class") != col("main")
    minority_lanes = col("stray_lanes")
    main_lanes = col("main_lanes")
    replicated = (
        entries.join(lane_counts, "bucket")
        .join(candidates.select("node", "cohort", "sketch"), "node")
        .withColumn(
            "lane",
            when(is_minority, _assign_lane(minority_lanes)).otherwise(
                minority_lanes + _assign_lane(main_lanes)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0),
                    when(is_minority, minority_lanes + main_lanes).otherwise(
                        minority_lanes
                    )
                    - 1,
                )
            ),
        )
        .withColumns({"low": least("lane", "met"), "high": greatest("lane", "met")})
        .select("bucket", "low", "high", "lane", "node", "class", "cohort", "sketch")
    )
    tiles = replicated.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _screen_candidates(tile, config),
        "tile bigint, nodes array<bigint>",
    )
    nodes = array_distinct(flatten(collect_set("nodes")))
    return (
        tiles.groupBy("tile")
        .agg(nodes.alias("nodes"))
        .select("tile", explode("nodes").alias("node"))
    )


def _screen_candidates(tile: pa.Table, config: MatchConfig) -> pa.Table:
    """Compare sketches between two lanes of a bucket, and group the nodes of candidate pairs by cohort pair."""
    lanes, nodes, classes, cohorts = (
        tile[name].to_numpy() for name in ("lane", "node", "class", "cohort")
    )
    left, right = (
        np.flatnonzero(lanes == tile[side][0].as_py()) for side in ("low", "high")
    )
    sketches = texts_to_buffer(tile["sketch"])[0].reshape(len(tile), -1)
    right_sketches = sketches[right]
    match_counts = np.empty((len(left), len(right)), np.uint16)
    for row, node_index in zip(match_counts, left):
        (right_sketches == sketches[node_index]).sum(axis=1, dtype=np.uint16, out=row)
    first, second = np.nonzero(
        (match_counts >= config.promising_agreement)
        & (classes[left, None] != classes[right])
    )
    pairs = np.array([left[first], right[second]])
    tile_ids, tile_index = np.unique(
        combine_hashes(*np.sort(cohorts[pairs].view(np.uint64), axis=0)),
        return_inverse=True,
    )
    tile_index, node_index = np.divmod(
        np.unique(tile_index * len(tile) + pairs), len(tile)
    )
    tile_nodes = [nodes[node_index[span]] for _, span in iter_key_runs(tile_index)]
    return pa.table(
        {
            "tile": tile_ids.view(np.int64),
            "nodes": pa.array(tile_nodes, pa.list_(pa.int64())),
        }
    )


def _verify_and_merge_classes(
    classes: DataFrame, tiles: DataFrame, candidates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Merge classes that have a verified pair of similar texts in the same tile."""
    texts = (
        tiles.join(candidates.select("node", "text"), "node")
        .join(classes, "node")
        .select("tile", "class", "text")
    )
    edges = materialise(
        texts.groupBy("tile").applyInArrow(
            lambda tile: _links(tile, config), "a bigint, b bigint"
        )
    )
    if edges.isEmpty():
        return classes
    vertices = edges.select(explode(array("a", "b"))).distinct()
    return materialise(
        recode(
            classes,
            "class",
            connected_components(vertices, edges).select("node", "component"),
        )
    )


def _links(tile: pa.Table, config: MatchConfig) -> pa.Table:
    """Return a spanning forest of edges between classes that connects all similar texts in a tile."""
    shingles = Shingles(tile["text"], config.shingle_words)
    classes = tile["class"].to_numpy().copy()
    min_similarity = config.threshold - ROUNDING_TOLERANCE
    edges = []
    candidate_mask = np.triu(shingles.similarity_ceilings() >= min_similarity, 1)
    for first in np.flatnonzero(candidate_mask.any(axis=1)):
        for second in np.flatnonzero(
            candidate_mask[first] & (classes != classes[first])
        ):
            if (
                classes[second] != classes[first]
                and shingles.similarity(first, second) >= min_similarity
            ):
                edges.append((classes[first], classes[second]))
                classes[classes == classes[second]] = classes[first]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
