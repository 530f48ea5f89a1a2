"""Classify URLs with allow/block rules and per-host learned path templates, using only DataFrame operations.

The paths of a host form a tree, which is generalised from the root down. Numbers and ids are replaced with wildcards
by regex. Among the children of a node, rare segments and those whose labels do not differ significantly from their
siblings' are merged into ``*``, and the subtrees below merged branches are pooled. Each path maps to one template, and
a template is blocked if its smoothed fraction of bad labels is high.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from curul.llm.tables import AliasedFrame, materialise, materialise_result
from curul.operators.joins import aggregate_by_key

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Runs of hexadecimal digits and hyphens that are long enough to be a hash or UUID, then any other number.
ID_PATTERN = r"(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{15,127}+(?![0-9A-Za-z])"
NUMBER_PATTERN = r"[0-9]+"


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/private/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TemplatePolicy:
    """Thresholds for generalising paths and blocking templates.

    A segment with fewer than ``min_support`` URLs becomes a wildcard. A branch with at least that many labels is merged
    if its bad-label rate is within ``max_deviations`` standard errors of its parent's. Segments from ``max_depth`` on
    are treated as one. Purity is the bad-label rate smoothed with ``prior_labels`` pseudo-counts, half of them bad, so
    that a few bad pages cannot block a template. A template is blocked if its purity is at least ``min_purity``.
    """

    min_support: int = 5
    max_deviations: float = 2.0
    max_depth: int = 8
    prior_labels: float = 2.0
    min_purity: float = 0.8

    def __post_init__(self):
        if self.max_depth < 1 or self.prior_labels <= 0:
            raise ValueError("the depth and the prior labels are positive")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def looks_like_junk(html: Column, max_symbol_ratio: float = 0.05) -> Column:
    """Flag pages with a high ratio of decorative symbols, as a weak label for unlabelled pages."""
    symbol_count = length(html) - length(translate(html, "!#$%*|", ""))
    return symbol_count > length(html) * max_symbol_ratio


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    policy: TemplatePolicy = TemplatePolicy(),
) -> DataFrame:
    """Add a ``verdict`` for each row's ``url`` from the longest matching rule, falling back to its template.

    ``labels`` has a ``url`` and a ``bad`` flag; null labels are ignored. Also adds ``host``, ``path``, the matching
    ``rule`` (or null), the ``template`` and its ``purity``.

    Returns one row per input row, so empty input gives empty output. A URL that is null or has no ``://`` has an empty
    host and path. Rows and labels are not deduplicated, and URLs are never truncated. A template without labels has
    purity 0.5, so it is allowed by default; one exactly at ``min_purity`` is blocked. Other columns pass through,
    unless an output column has the same name.
    """
    aliased_pages = AliasedFrame(pages)
    aliased_labels = AliasedFrame(labels)
    parsed_pages = _with_url_parts(aliased_pages.frame, aliased_pages["url"])
    page_rows = parsed_pages.select(
        "host", "shape", lit(1).alias("urls"), lit(None).cast("int").alias("bad")
    )
    label_rows = _with_url_parts(aliased_labels.frame, aliased_labels["url"]).select(
        "host", "shape", lit(0), aliased_labels["bad"].cast("int")
    )
    counts = (
        greatest(F.sum("urls"), count("bad")),
        count("bad"),
        count_if(col("bad") > 0),
    )
    shapes = (
        page_rows.union(label_rows)
        .groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", "urls", "labels", "bad")
    )

    templates = materialise_result(
        pages.sparkSession, lambda: _infer_templates(shapes, policy)
    )
    classified = parsed_pages.join(templates, ["host", "shape"], "left").withColumn(
        "fit", longest_matching_rule(col("host"), col("path"), rules)
    )
    template_verdict = when(col("purity") >= policy.min_purity, "block").otherwise(
        "allow"
    )
    classified = classified.withColumns(
        {"rule": col("fit.name"), "verdict": coalesce("fit.verdict", template_verdict)}
    )
    return aliased_pages.restore(
        classified, ["host", "path", "rule", "verdict", "template", "purity"]
    )


def _with_url_parts(df: DataFrame, url: Column) -> DataFrame:
    shape = regexp_replace(
        regexp_replace("path", ID_PATTERN, "{id}"), NUMBER_PATTERN, "{n}"
    )
    return df.withColumns({"host": extract_host(url), "path": path_of(url)}).withColumn(
        "shape", shape
    )


def _infer_templates(shapes: DataFrame, policy: TemplatePolicy) -> DataFrame:
    """Infer the ``template`` and ``purity`` for each host and normalised path (``shape``)."""
    # A path starts with a slash, so the element at index 0 is empty and the segment at depth d has index d.
    segments = split("shape", "/", policy.max_depth + 1)
    shapes = materialise(
        shapes.withColumns({"segments": segments, "template": lit("")})
    )
    max_segments = shapes.agg(F.max(size("segments"))).first()[0] or 1
    completed = shapes.filter(size("segments") == 1)
    for depth in range(1, max_segments):
        shapes = materialise(
            _generalise(shapes.filter(size("segments") > depth), depth, policy)
        )
        completed = completed.unionByName(shapes.filter(size("segments") == depth + 1))
    purity = (F.sum("bad") + policy.prior_labels / 2) / (
        F.sum("labels") + policy.prior_labels
    )
    purities = aggregate_by_key(completed, ["host", "template"], purity.alias("purity"))
    return completed.join(purities, ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def _generalise(shapes: DataFrame, depth: int, policy: TemplatePolicy) -> DataFrame:
    """Append the segment at ``depth`` to each template, or ``*`` if its branch is merged with its siblings."""
    parent_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", col("segments")[depth])
    branch_stats = shapes.groupBy(*parent_keys, "segment").agg(
        *(F.sum(name).alias(name) for name in ("urls", "labels", "bad"))
    )
    bad_rate = try_divide(F.sum("bad"), F.sum("labels"))
    parent_stats = aggregate_by_key(
        branch_stats, parent_keys, bad_rate.alias("rate"), count("*").alias("siblings")
    )

    expected_bad = col("labels") * col("rate")
    within_tolerance = (
        col("bad") - expected_bad
    ) ** 2 <= policy.max_deviations**2 * expected_bad * (1 - col("rate"))
    is_similar = (
        (col("siblings") > 1) & (col("labels") >= policy.min_support) & within_tolerance
    )
    template_segment = when(
        (col("urls") < policy.min_support) | is_similar, "*"
    ).otherwise(col("segment"))
    segment_mapping = branch_stats.join(parent_stats, parent_keys).select(
        *parent_keys, "segment", template_segment.alias("step")
    )
    joined = shapes.join(segment_mapping, [*parent_keys, "segment"])
    return joined.withColumn("template", concat_ws("/", "template", "step")).drop(
        "segment", "step"
    )
