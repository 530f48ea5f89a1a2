"""Exact similarity joins that use signature-based blocking to avoid a cross join."""

import json
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    explode,
    floor,
    from_json,
    length,
    levenshtein,
    lit,
    sort_array,
    substring,
    xxhash64,
)

# Strings are split into this many more segments than the allowed edits. More matching segments make signatures more
# selective, so a common given name or surname alone yields no candidates, at the cost of more signatures per string.
MIN_MATCHING_SEGMENTS = 4


def edit_distance_join(
    queries: DataFrame,
    query_col: str,
    targets: DataFrame,
    target_col: str,
    max_edits: int,
) -> DataFrame:
    """Return all distinct query and target string pairs within ``max_edits``, with their Levenshtein ``distance``.

    Each target is split into equal segments. Edits can affect at most ``max_edits`` of them, so the rest appear in
    the query, shifted by preceding insertions and deletions. Targets get one signature per combination of edited
    segments, and queries get one per combination and shift. Pairs with matching signatures are then verified.
    """
    num_segments = max_edits + MIN_MATCHING_SEGMENTS
    target_signatures = _compute_signatures(
        targets,
        target_col,
        _enumerate_alignments(num_segments, max_edits, growths=(0,)),
    )
    query_signatures = _compute_signatures(
        queries,
        query_col,
        _enumerate_alignments(num_segments, max_edits, growths=(-1, 0, 1)),
    )
    distance = levenshtein(query_col, target_col, max_edits)
    # Force a sort-merge join: the planner underestimates the size of the exploded signatures and could broadcast them.
    candidates = query_signatures.join(
        target_signatures.hint("merge"), "signature"
    ).select(query_col, target_col)
    return (
        candidates.withColumn("distance", distance)
        .filter(col("distance") >= 0)
        .distinct()
    )


def _enumerate_alignments(
    num_segments: int, num_edited: int, growths: tuple[int, ...]
) -> list[tuple[int | None, ...]]:
    """List the distinct alignments with a target: each segment's shift (None if edited), then the net length change."""
    alignments = {}
    for edited_indices in combinations(range(num_segments), num_edited):
        for length_deltas in product(growths, repeat=num_edited):
            delta_by_index = dict(zip(edited_indices, length_deltas))
            shifts = accumulate(
                delta_by_index.get(index, 0) for index in range(num_segments + 1)
            )
            alignments[
                tuple(
                    None if index in delta_by_index else shift
                    for index, shift in enumerate(shifts)
                )
            ] = None
    return list(alignments)


def _compute_signatures(
    df: DataFrame, text_col: str, alignments: list[tuple[int | None, ...]]
) -> DataFrame:
    num_segments = len(alignments[0]) - 1
    target_length = length(text_col) - col("layout")[num_segments]

    def get_segment(index: int) -> Column:
        start, end = (
            floor(target_length * boundary / num_segments).cast("int")
            for boundary in (index, index + 1)
        )
        return substring(text_col, start + col("layout")[index] + 1, end - start)

    edited_flags = [col("layout")[index].isNull() for index in range(num_segments)]
    alignment_array = from_json(lit(json.dumps(alignments)), "array<array<int>>")
    aligned = df.select(text_col, explode(alignment_array).alias("layout")).filter(
        target_length >= 0
    )
    return aligned.select(
        text_col,
        xxhash64(
            target_length, *edited_flags, *map(get_segment, range(num_segments))
        ).alias("signature"),
    )


def word_subset_join(
    queries: DataFrame, query_words: Column, targets: DataFrame, target_words: Column
) -> DataFrame:
    """Join each query to the targets that contain all its words and at most one extra, returned as ``missing_word``.

    Both expressions must be arrays of distinct words. A target's join keys are its full sorted word array and each
    leave-one-out variant, so matches need no further verification.
    """
    target_signatures = (
        targets.withColumn("_words", sort_array(target_words))
        .withColumn(
            "missing_word", explode(array_append("_words", lit(None).cast("string")))
        )
        .withColumn("_words", array_except("_words", array("missing_word")))
    )
    return (
        queries.withColumn("_words", sort_array(query_words))
        .join(target_signatures, "_words")
        .drop("_words")
    )
