"""PageRank and in-degree for a graph whose edges are defined by channels (directed hyperedges), such as bills.

``roles`` has one row per string ``channel`` and ``node``, with the flags ``sends`` and ``receives``. The edge weight
from one node to another is the number of channels in which the first sends and the second receives. The cost of a
channel is proportional to the sum of its sender and receiver counts rather than their product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from curul.functions.measures import last_row
from curul.operators.joins import aggregate_by_key, union_by_name
from curul.sources.scratch import materialize

ITERATIONS_PER_CHECKPOINT = 5
# A channel is large (flagged ``crowded``) if its sender and receiver counts both exceed this threshold.
MAX_PAIRWISE_NODES = 32


def pagerank(roles: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, starting from a uniform distribution. Scores sum to 1."""
    # Encode nodes and channels as numeric IDs. Materialize them before use so a task retry cannot change them.
    channels = roles.groupBy("channel").agg(count_if("receives").alias("receivers"))
    channels = materialize(
        channels.withColumn("channel_id", monotonically_increasing_id())
    )
    fan_out = col("receivers") - col("receives").cast("int")
    senders = roles.filter("sends").join(channels, "channel").filter(fan_out > 0)
    out_weights = senders.groupBy("node").agg(
        F.sum(fan_out).alias("weight"), count_if("receives").alias("own")
    )
    nodes = roles.select("node").distinct().join(out_weights, "node", "left")
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    uniform_prob = 1 / max(nodes.count(), 1)

    # Two kinds of virtual channel reduce each iteration to a matrix product. The teleport channel distributes random
    # jumps and the scores of dangling nodes; a per-node correction channel subtracts self-loop contributions.
    channel_id = col("channel_id")
    teleport_id = lit(-1)
    self_loop_id = -2 - col("id")
    self_loop_nodes = nodes.filter(col("own") > 0)
    to_channels = [
        senders.join(nodes, "node").select("id", channel_id, damping / col("weight")),
        self_loop_nodes.select(
            "id", self_loop_id, -damping * col("own") / col("weight")
        ),
        nodes.select(
            "id", teleport_id, when(col("weight").isNull(), 1.0).otherwise(1 - damping)
        ),
    ]
    to_nodes = [
        roles.filter("receives")
        .join(channels, "channel")
        .join(nodes, "node")
        .select(channel_id, "id", lit(1.0)),
        self_loop_nodes.select(self_loop_id, "id", lit(1.0)),
        nodes.select(teleport_id, "id", lit(uniform_prob)),
    ]
    transitions = [
        materialize(union_by_name(df.toDF("id", "target", "share") for df in dfs))
        for dfs in (to_channels, to_nodes)
    ]

    scores = nodes.select("id", lit(uniform_prob).alias("score"))
    for iteration in range(1, iterations + 1):
        for transition in transitions:
            contributions = transition.join(scores, "id").selectExpr(
                "target AS id", "score * share AS flow"
            )
            scores = aggregate_by_key(
                contributions, ["id"], F.sum("flow").alias("score")
            )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score")


def count_distinct_senders(
    roles: DataFrame, max_pairwise_nodes: int = MAX_PAIRWISE_NODES
) -> DataFrame:
    """Return the exact in-degree of each receiving ``node``, excluding self-loops, as ``senders``.

    Node pairs are enumerated only for channels with at most ``max_pairwise_nodes`` nodes on one side. Nodes that
    share the same set of larger channels form an equivalence class, and senders are counted between classes. The
    largest channel of a class contributes its sender count directly.
    """
    sizes = aggregate_by_key(
        roles,
        ["channel"],
        count_if("sends").alias("size"),
        count_if("receives").alias("receivers"),
    )
    sized_roles = materialize(
        roles.join(sizes, "channel").withColumn(
            "crowded", least("size", "receivers") > max_pairwise_nodes
        )
    )
    senders, sender_channels = _build_equivalence_classes(
        sized_roles.filter("crowded AND sends"), "sender"
    )
    receivers, receiver_channels = _build_equivalence_classes(
        sized_roles.filter("crowded AND receives"), "node"
    )

    largest = last_row("size", "channel")
    main_channels = aggregate_by_key(
        receiver_channels,
        ["node_class"],
        largest["channel"].alias("main"),
        largest["size"].alias("size"),
    )
    main_senders = sender_channels.select("sender_class", col("channel").alias("main"))
    non_main_senders = materialize(
        receiver_channels.select("node_class", "channel")
        .join(main_channels, "node_class")
        .filter(col("channel") != col("main"))
        .join(sender_channels, "channel")
        .select("node_class", "main", "sender_class", "members")
        .distinct()
        .join(main_senders, ["sender_class", "main"], "left_anti")
    )
    class_counts = main_channels.select("node_class", "size").union(
        non_main_senders.select("node_class", "members")
    )
    class_counts = aggregate_by_key(
        class_counts, ["node_class"], F.sum("size").alias("senders")
    )

    # Add a self-loop to every receiver so that subtracting 1 at the end always excludes the node itself.
    small_channel_senders = sized_roles.filter("sends AND NOT crowded").select(
        "channel", col("node").alias("sender")
    )
    pairs = (
        sized_roles.filter("receives AND NOT crowded")
        .join(small_channel_senders, "channel")
        .select("node", "sender")
    )
    uncounted_pairs = (
        pairs.union(sized_roles.filter("receives").select("node", "node"))
        .distinct()
        .join(receivers.join(main_channels, "node_class"), "node", "left")
        .join(senders, "sender", "left")
        .join(main_senders, ["sender_class", "main"], "left_anti")
        .join(non_main_senders, ["node_class", "sender_class"], "left_anti")
        .select("node", lit(1).alias("senders"))
    )
    counts = union_by_name(
        [
            uncounted_pairs,
            receivers.join(class_counts, "node_class").select("node", "senders"),
        ]
    )
    return counts.groupBy("node").agg((F.sum("senders") - 1).alias("senders"))


def _build_equivalence_classes(
    roles: DataFrame, node_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each node's class (a 128-bit hash of its channel set) and each class's channels and ``members`` count."""
    hash_parts = (
        F.sum(xxhash64(lit(salt), "channel").cast("decimal(20)")).alias(salt)
        for salt in ("high", "low")
    )
    classes = materialize(
        roles.groupBy("node").agg(struct(*hash_parts).alias(f"{node_col}_class"))
    )
    channels = (
        roles.join(classes, "node")
        .groupBy(f"{node_col}_class", "channel", "size")
        .agg(count("*").alias("members"))
    )
    return classes.withColumnRenamed("node", node_col), channels
