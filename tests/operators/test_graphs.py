import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import expr

from curul.operators.components import connected_components
from curul.operators.pagerank import count_distinct_senders, pagerank
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def reference_pagerank(nodes, weights: Counter, iterations: int) -> dict:
    out_weights = Counter(sender for sender, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (sender, receiver), weight in weights.items():
            contributions[receiver] += scores[sender] * weight / out_weights[sender]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_components_of_long_chain_star_and_isolated_nodes(frame, edges_per_batch):
    nodes = [f"n{number}" for number in random.Random(1).sample(range(1000), 200)]
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *((nodes[120], leaf) for leaf in nodes[120:180]),
        (nodes[1], nodes[0]),
    ]
    random.Random(2).shuffle(edges)
    components_df = connected_components(
        frame("node string", zip(nodes)),
        frame("a string, b string", edges),
        edges_per_batch,
    )
    assert_rows(components_df, reference_components(nodes, edges))


def test_pagerank_over_channels_matches_explicit_edge_list(frame):
    rng = random.Random(1)
    nodes = [f"n{number}" for number in range(15)]
    roles = [
        (f"c{size}", node, rng.random() < 0.5, rng.random() < 0.4)
        for size in (1, 2, 3, 4, 6, 15)
        for node in rng.sample(nodes, size)
    ]
    weights = Counter(
        (a[1], b[1])
        for a, b in product(roles, roles)
        if a[0] == b[0] and a[1] != b[1] and a[2] and b[3]
    )
    graph_df = frame(
        "channel string, node string, sends boolean, receives boolean", roles
    )
    assert_rows(pagerank(graph_df, 6), reference_pagerank(nodes, weights, 6).items())
    assert_rows(
        count_distinct_senders(graph_df).filter("senders > 0"),
        Counter(receiver for _, receiver in weights).items(),
    )


@pytest.mark.parametrize("crowd", [0, 3])
def test_distinct_sender_counts_are_exact_across_node_classes(frame, crowd):
    rng = random.Random(crowd)
    channel_sizes = enumerate([2, 3, 4, 5, 6, 12, 15, 20, 25])
    memberships = [
        (f"c{channel}", f"n{node}")
        for channel, size in channel_sizes
        for node in rng.sample(range(40), size)
    ]
    roles = [
        (*membership, rng.random() < 0.5, rng.random() < 0.5)
        for membership in memberships
    ]
    edges = {
        (a[1], b[1])
        for a, b in product(roles, roles)
        if a[0] == b[0] and a[1] != b[1] and a[2] and b[3]
    }
    graph_df = frame(
        "channel string, node string, sends boolean, receives boolean", roles
    )
    assert_rows(
        count_distinct_senders(graph_df, crowd).filter("senders != 0"),
        Counter(node for _, node in edges).items(),
    )


def test_counts_senders_in_large_channels_without_enumerating_pairs(spark):
    node = expr("id DIV 2")
    roles_df = spark.range(80_000).select(
        expr("string(id % 2)"), node.cast("string"), node < 20_000, node >= 20_000
    )
    counts_df = count_distinct_senders(
        roles_df.toDF("channel", "node", "sends", "receives")
    )
    assert_rows(counts_df.groupBy("senders").count(), [(20_000, 20_000)])
