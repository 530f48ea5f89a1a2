import re
from collections import Counter

from pyspark.sql.functions import col

from curul.llm.jobs import URL_RULES, url_verdicts
from curul.llm.url_filters import Rule, TemplatePolicy, classify_urls, looks_like_junk
from tests.comparison import assert_rows, get_executed_plan
from tests.llm.corpus import (
    collect_checking_passthrough,
    collect_records,
    read_sample_records,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

LABELS_SCHEMA = "url string, bad boolean"


def test_applies_longest_matching_rule_and_handles_edge_case_urls(frame):
    long_path = "/" + "a/" * 50_000
    expected = [
        (
            "http://A.Example.NET/en/x?y=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/#top", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?next=http://x/y", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("https://a.tie/bc", "a.tie", "/bc", "tie/bc", "block"),
        (f"ftp://h{long_path}", "h", long_path, None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        frame("url string", [row[:1] for row in expected])
    )
    rules = [*URL_RULES, Rule("allow", "a.tie"), Rule("block", "tie", "/bc")]
    results = collect_checking_passthrough(
        classify_urls(
            pages_df,
            frame(LABELS_SCHEMA, [(None, None)]),
            rules,
            TemplatePolicy(max_depth=2),
        )
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert Counter(tuple(row[name] for name in columns) for row in results) == Counter(
        expected
    )


def test_templates_generalize_merge_and_block_urls(frame):
    labels = [
        (f"http://shop/{segment}/item/{n}", False)
        for segment in ("red", "blue")
        for n in range(10)
    ]
    labels += [
        (f"http://shop/{segment}/cart/{n:032x}", True)
        for segment in ("red", "blue")
        for n in range(9)
    ]
    labels += [(f"http://blog/tag/{name}", True) for name in "abcdefgh"]
    labels += [(f"http://blog/post/{name}", False) for name in "abcdefgh"]
    labels += [
        ("http://tiny/x", True),
        ("http://tiny/y", True),
        *[("http://edge/z", True)] * 3,
    ]
    expected = [
        ("http://shop/green/item/777", "/*/item/{n}", 1 / 22, "allow"),
        (f"http://shop/green/cart/{'f' * 32}", "/*/cart/{id}", 19 / 20, "block"),
        ("http://blog/tag/new", "/tag/*", 9 / 10, "block"),
        ("http://blog/post/new", "/post/*", 1 / 10, "allow"),
        ("http://other/tag/new", "/*/*", 1 / 2, "allow"),
        ("http://tiny/z", "/*", 3 / 4, "allow"),
        ("http://edge/z", "/*", 4 / 5, "block"),
    ]
    classified_df = classify_urls(
        frame("url string", [row[:1] for row in expected]), frame(LABELS_SCHEMA, labels)
    )
    assert_rows(classified_df.select("url", "template", "purity", "verdict"), expected)


def test_flags_symbol_heavy_pages_as_junk(apply):
    expected = {
        "<p>BUY!! NOW$$$</p>": True,
        "<!DOCTYPE html><p>A plain page.</p>": False,
        "": False,
        None: None,
    }
    assert apply(lambda name: looks_like_junk(col(name)), expected) == expected


def test_empty_input_returns_no_rows(frame):
    assert_rows(classify_urls(frame("url string", []), frame(LABELS_SCHEMA, [])), [])


def test_classifies_all_sample_pages_without_python_udfs(spark, sample):
    classified_df = url_verdicts(spark, sample)
    results = collect_records(classified_df)
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert len(results) == len(read_sample_records(sample, "pages"))
    for row in results:
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["purity"] >= 0.8 else "allow"
        )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )
