"""Mix sources to target weights by hierarchical budget allocation, using only DataFrame operations.

Documents are grouped into the leaves of a hierarchy such as domain, language and source. A token budget is allocated
top-down by weight. If a node cannot fill its share, the shortfall is redistributed to its siblings, and only what they
cannot absorb goes to the parent's siblings. Each leaf then samples its documents in a different seeded order per epoch
until its quota is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from curul.llm.tables import AliasedFrame, materialise, materialise_result
from curul.llm.words import word_count

# A leaf's last epoch is split by sort key range into slices of about this many rows, and only one slice is sorted.
ROWS_PER_SLICE = 256
# Slices are aggregated level by level, 2 ** FAN_OUT_BITS at a time, which bounds the rows in each window partition.
FAN_OUT_BITS = 12


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column that names its nodes, and their weights relative to their siblings.

    Unlisted and null names get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight_of(self, name: Column) -> Column:
        """Return the weight for the given node name."""
        cases = (
            when(name == key, float(weight)) for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration: the levels from the root down, and the token budget.

    The budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is sampled
    more than ``max_epochs`` times, so any budget beyond that is unused.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.tokens or 0, self.corpus_share) < 0
        ):
            raise ValueError(
                "a recipe has at least one level and one epoch, and its budget is not negative"
            )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    token_column: str | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Return a row for each time a document is sampled, with its zero-based ``epoch`` and per-epoch sort key ``draw``.

    Also adds ``n_tokens`` (the word count of the full ``text``, or ``token_column``) and ``budgeted_tokens``, which is
    smaller only for the document that exhausts a leaf's quota. Its text is not truncated. Sampling depends on the seed,
    ``doc_id`` and ``text``, never on row order or partitioning.

    A null level value forms its own node. Documents without tokens, such as null and empty texts, are never sampled.
    Rows with the same id and text tie: they are sampled together and split the remaining quota evenly, rounded down.
    Empty input produces empty output. Other columns pass through unless an output column has the same name.
    """
    aliased = AliasedFrame(docs)
    token_count = (
        word_count(aliased["text"])
        if token_column is None
        else aliased[token_column].cast("bigint")
    )
    annotated = aliased.frame.withColumns(
        {
            "path": array(
                *(aliased[level.column].cast("string") for level in recipe.levels)
            ),
            "identity": xxhash64(aliased["doc_id"], aliased["text"]),
            "n_tokens": token_count,
        }
    )

    def build_sampling_plan() -> DataFrame:
        doc_sizes = materialise(
            annotated.select("path", "identity", "n_tokens")
        ).filter("n_tokens > 0")
        leaves = materialise(
            doc_sizes.groupBy("path").agg(
                F.sum("n_tokens").alias("supply"), count("*").alias("rows")
            )
        )
        return _compute_cutoffs(
            doc_sizes,
            leaves.join(allocate_quotas(leaves, recipe), "path"),
            recipe.seed,
            rows_per_slice,
        )

    partial_epoch_key = _random_sort_key(recipe.seed, "full_epochs")
    epoch_count = col("full_epochs") + coalesce(
        partial_epoch_key <= col("cutoff"), lit(False)
    ).cast("int")
    sampled = (
        annotated.drop("n_tokens")
        .join(materialise_result(docs.sparkSession, build_sampling_plan), "path")
        .filter(epoch_count > 0)
        .withColumn("n_tokens", token_count)
        .withColumn(
            "epoch",
            explode(when(col("n_tokens") > 0, sequence(lit(0), epoch_count - 1))),
        )
        .withColumn("draw", _random_sort_key(recipe.seed, "epoch"))
    )
    is_at_cutoff = (col("epoch") == col("full_epochs")) & (col("draw") == col("cutoff"))
    sampled = sampled.withColumn(
        "budgeted_tokens", least(when(is_at_cutoff, col("last_tokens")), "n_tokens")
    )
    return aliased.restore(sampled, ["epoch", "draw", "n_tokens", "budgeted_tokens"])


def allocate_quotas(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate an integer token ``quota`` to each leaf, given its ``path`` from the root and its token ``supply``.

    A node's capacity is the total capacity of its leaves. A node keeps its weighted share up to that capacity, so
    siblings absorb a shortfall before it propagates to an ancestor. Branches with weight 0 are omitted.
    """
    budget = (
        floor(F.sum("supply") * recipe.corpus_share)
        if recipe.tokens is None
        else F.max(lit(recipe.tokens))
    )
    quotas = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        budget.cast("bigint").alias("quota")
    )
    for depth, level in enumerate(recipe.levels):
        leaves = leaves.filter(level.weight_of(col("path")[depth]) > 0)
    for depth, level in enumerate(recipe.levels):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            (F.sum("supply") * recipe.max_epochs).alias("capacity")
        )
        parent = F.slice("path", 1, depth)
        name = col("path")[depth]
        nodes = nodes.withColumns({"parent": parent, "weight": level.weight_of(name)})
        quotas = _allocate_among_siblings(
            nodes.join(quotas.toDF("parent", "budget"), "parent")
        )
    return quotas


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` to each node, at the rate that uses up its parent's budget.

    This is water-filling: nodes saturate in order of capacity per unit weight. Assuming that any prefix of that order
    is saturated gives a lower bound on the rate, so the true rate is the maximum of these bounds.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    desc_window = sibling_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("path")
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(asc_window) + col("capacity")
    )
    rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    shares = rates.withColumn(
        "share", least("capacity", F.max("rate").over(sibling_window) * col("weight"))
    )
    # Round the running total rather than each share, so the quotas still sum to the budget.
    running_totals = shares.withColumn(
        "reached", F.round(F.sum("share").over(asc_window)).cast("bigint")
    )
    quota = least("capacity", col("reached") - lag("reached", 1, 0).over(asc_window))
    return running_totals.select("path", quota.alias("quota"))


def _random_sort_key(seed: int, epoch_column: str) -> Column:
    """Return a seeded 63-bit random key that orders documents within an epoch."""
    return shiftrightunsigned(
        xxhash64(lit(seed), col(epoch_column).cast("int"), "identity"), 1
    )


def _compute_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, seed: int, rows_per_slice: int
) -> DataFrame:
    """Compute each leaf's ``full_epochs``, the sort key that ends its partial epoch, and the tokens left for that key.

    The cutoff is found by radix selection, most significant bits first, from sums that are partially aggregated before
    each shuffle. Even a skewed leaf that holds most of the corpus is never sorted or moved to a single partition.
    """
    leaves = materialise(
        leaves.selectExpr(
            "path",
            "rows",
            "CAST(quota DIV supply AS INT) AS full_epochs",
            "quota % supply AS wanted",
        )
    )
    max_leaf_rows = leaves.agg(F.max("rows")).first()[0] or 1
    steps = math.ceil(math.log2(max(max_leaf_rows / rows_per_slice, 2)) / FAN_OUT_BITS)
    shifts = [63 - FAN_OUT_BITS * step for step in range(steps + 1)] + [0]

    cutoff_prefixes = leaves.filter("wanted > 0").select(
        "path", "full_epochs", "wanted", lit(0).alias("cutoff")
    )
    sort_key = _random_sort_key(seed, "full_epochs")
    slice_window = Window.partitionBy("path").orderBy("cutoff")
    for previous_shift, shift in zip(shifts, shifts[1:]):
        slices = (
            doc_sizes.join(cutoff_prefixes, "path")
            .filter(shiftright(sort_key, previous_shift) == col("cutoff"))
            .groupBy(
                "path",
                "full_epochs",
                "wanted",
                shiftright(sort_key, shift).alias("cutoff"),
            )
            .agg(F.sum("n_tokens").alias("tokens"), count("*").alias("ties"))
            .withColumn(
                "wanted",
                col("wanted") - F.sum("tokens").over(slice_window) + col("tokens"),
            )
        )
        cutoff_prefixes = materialise(
            slices.filter("wanted BETWEEN 1 AND tokens").drop("tokens")
        )
    cutoffs = cutoff_prefixes.selectExpr(
        "path", "cutoff", "wanted DIV ties AS last_tokens"
    )
    return leaves.select("path", "full_epochs").join(cutoffs, "path", "left")
