from collections import Counter

from curul.analytics.signers import signer_influence
from tests.comparison import assert_rows, run_sql_file
from tests.operators.test_graphs import reference_pagerank
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def test_influence_matches_pagerank_on_supporter_author_graph(spark, odd):
    graph = dict(run_sql_file("analytics/supported_authors.sql", odd))
    weights = Counter(
        (person, author) for person, authors in graph.items() for author in authors
    )
    supporter_counts = Counter(author for _, author in weights)
    scores = reference_pagerank(graph, weights, 20)
    assert_rows(
        signer_influence(spark, odd),
        [(person, scores[person], supporter_counts[person]) for person in graph],
    )


def test_influence_is_empty_without_signatures(spark, blank):
    assert_rows(signer_influence(spark, blank, iterations=2), [])
