import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from curul.llm.jobs import training_mix
from curul.llm.mixing import Level, Recipe, allocate_quotas, mix_sources
from tests.comparison import assert_rows, get_executed_plan
from tests.llm.corpus import (
    collect_checking_passthrough,
    prose,
    collect_records,
    read_sample_records,
    with_conflicting_columns,
    split_words,
)
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

DOCS_SCHEMA = "doc_id bigint, source string, text string"
SOURCE_SIZES = {
    "web/en/a": 10,
    "web/en/b": 1000,
    "web/fr/c": 300,
    "books/en/d": 100,
    "books/en/e": 150,
    "spam/en/f": 999,
}


@pytest.mark.parametrize(
    "tokens, max_epochs, quotas",
    [
        (32, 1, [6, 6, 4, 8, 8]),
        (400, 1, [10, 140, 50, 100, 100]),
        (480, 1, [10, 170, 60, 100, 140]),
        (1050, 1, [10, 590, 200, 100, 150]),
        (1060, 2, [20, 400, 140, 200, 300]),
        (10**12, 1, [10, 1000, 300, 100, 150]),
        (0, 1, [0, 0, 0, 0, 0]),
    ],
)
def test_quota_shortfall_is_redistributed_to_siblings_before_ancestors(
    frame, tokens, max_epochs, quotas
):
    leaves_df = frame(
        "path array<string>, supply bigint",
        [(path.split("/"), size) for path, size in SOURCE_SIZES.items()],
    )
    levels = Level("domain", {"spam": 0}), Level("lang", {"en": 3}), Level("source")
    actual = allocate_quotas(
        leaves_df, Recipe(levels, tokens, max_epochs=max_epochs)
    ).collect()
    assert {"/".join(path): quota for path, quota in actual} == dict(
        zip(SOURCE_SIZES, quotas)
    )


def test_each_source_fills_quota_in_seeded_epoch_order(frame):
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 50 else "small", "w " * rng.randint(1, 20))
        for n in range(5000)
    ]
    recipe = Recipe([Level("source")], tokens=5000, max_epochs=3, seed=4)
    all_records = collect_records(
        mix_sources(frame(DOCS_SCHEMA, rows), replace(recipe, tokens=10**9))
    )
    assert len(all_records) == 3 * len(rows)
    expected = []
    remaining_quotas = {"hot": 2500, "small": 2500}
    for row in sorted(all_records, key=lambda row: (row["epoch"], row["draw"])):
        if budgeted_tokens := min(row["n_tokens"], remaining_quotas[row["source"]]):
            expected.append((row["doc_id"], row["epoch"], budgeted_tokens))
            remaining_quotas[row["source"]] -= budgeted_tokens
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    mixed_df = mix_sources(
        frame(DOCS_SCHEMA, rows[::-1]).repartition(3), recipe, rows_per_slice=1
    )
    assert_rows(mixed_df.select("doc_id", "epoch", "budgeted_tokens"), expected)


def test_handles_edge_case_rows(frame):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, None, "one two"),
        *[(4, "twins", "w " * 40)] * 3,
    ]
    rows.append((5, "long", prose(1, 100_000)))
    actual = collect_checking_passthrough(
        mix_sources(
            with_conflicting_columns(frame(DOCS_SCHEMA, rows)),
            Recipe([Level("source")], 202),
        )
    )
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["budgeted_tokens"]) for row in actual
    ) == {
        (None, 2, 2): 1,
        (4, 40, 33): 3,
        (5, 100_000, 100): 1,
    }


def test_empty_input_returns_no_rows(frame):
    assert_rows(mix_sources(frame(DOCS_SCHEMA, []), Recipe([Level("source")])), [])


def test_training_mix_matches_weights_without_python_udfs(spark, sample):
    mixed_df = training_mix(spark, sample)
    tokens_by_domain = Counter()
    for row in collect_records(mixed_df):
        tokens_by_domain[row["domain"]] += row["budgeted_tokens"]
    budget = int(
        0.8
        * sum(
            len(split_words(row["text"]))
            for row in read_sample_records(sample, "documents")
        )
    )
    assert tokens_by_domain.total() == budget
    assert tokens_by_domain == pytest.approx(
        {"web": 0.55 * budget, "news": 0.25 * budget, "books": 0.2 * budget}, abs=1
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(mixed_df)
    )
