"""Classify URLs by explicit rules, falling back to the label statistics of their path template.

Each host's paths form a tree, which is generalised top-down. ID-like segments become wildcards,
rare siblings are pooled under `*`, and a sibling whose labels do not differ significantly from
those of a sibling with more labels is merged into it and takes its name. Each level takes a few
aggregations over all hosts at once, so even a host with a third of all pages does not overload a
single task. There is no depth limit, and levels without branching are processed in one step.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
    zip_with,
)

from reelfold.llm.layout import checkpoint_and_release_shuffles, unwrap
from reelfold.plans.joins import skew_join

ALLOW, BLOCK = "allow", "block"

# Patterns for the variable parts of a path, and the wildcards that replace them.
_WILDCARD_PATTERNS = (
    (r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b", "<uuid>"),
    (r"(?i)\b[0-9a-f]{16,}+\b", "<hex>"),
    (r"[0-9]+", "<n>"),
)
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")
_PARENT_KEYS = ("host", "template")


class UrlRule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising and classifying paths."""

    #: A segment with fewer pages than this under its parent is pooled under `*`.
    min_pages: int = 5
    #: Siblings merge unless their unwanted rates differ by more than this many standard errors.
    max_z: float = 2.0
    #: Pseudo-count for smoothing a template's purity towards that of the rest of its host.
    smoothing: float = 5.0
    #: Prior purity of a host.
    prior: float = 0.1
    #: Templates with at least this purity are rejected.
    reject_from: float = 0.8


def classify_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict` to rows that have a `url`.

    `is_unwanted` is a boolean label, null for unlabelled pages. `purity` is the smoothed fraction
    of unwanted pages in the template. The longest matching rule applies, with ties going to the
    first. If no rule matches, a page is blocked when its template is rejected.

    A URL that is null or lacks `://` has an empty host and path. Duplicate rows are each counted
    and classified, and empty input gives empty output. The added columns overwrite existing ones
    of the same name.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = coalesce(col("url").cast("string"), lit(""))
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed = pages.select(
        struct("*").alias("row"),
        translate(
            regexp_extract(url, url_pattern, 1), uppercase, uppercase.lower()
        ).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
        is_unwanted.alias("label"),
    ).withColumn("shape", _normalize_path_segments(col("path")))

    leaves = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("unwanted"),
    )
    templates = _build_template_tree(checkpoint_and_release_shuffles(leaves), settings)
    rule = _match_longest_rule(rules)
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    return unwrap(
        skew_join(parsed, templates, ["host", "shape"], salt_by=["path"]),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        template=col("template"),
        purity=col("purity"),
        verdict=coalesce(rule["verdict"], template_verdict),
    )


def looks_like_junk(html: Column) -> Column:
    """Return whether at least 20% of the visible text is symbols, or null if there is none.

    Intended as a weak label for otherwise unlabelled pages.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|\s+"
    )
    visible_text = regexp_replace(
        regexp_replace(html, markup_pattern, ""), r"&#?\w+;", "&"
    )
    symbol_count = regexp_count(visible_text, lit(r"[^\p{L}\p{M}\p{N}.,]"))
    return try_divide(symbol_count, length(visible_text)) >= 0.2


def _normalize_path_segments(path: Column) -> Column:
    """Split a path into segments, replacing ids with wildcards."""
    for pattern, wildcard in _WILDCARD_PATTERNS:
        path = regexp_replace(path, pattern, wildcard)
    return _segments_after(split(path, "/"), lit(1))


def _segments_after(segments: Column, depth: Column) -> Column:
    return F.slice(segments, depth + 1, size(segments))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_template_tree(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the `template` and `purity` of every `(host, shape)`."""
    pending = leaves.withColumns({"template": lit(""), "depth": lit(0)})
    finished = []
    while not finished or not pending.isEmpty():
        extended = checkpoint_and_release_shuffles(
            _descend_one_level(_extend_common_prefix(pending, settings), settings)
        )
        finished.append(extended.filter("depth >= size(shape)"))
        pending = extended.filter("depth < size(shape)")
    tree = reduce(DataFrame.unionByName, finished)

    def smooth_rate(
        unwanted_sql: str, labelled_sql: str, prior: Column | float
    ) -> Column:
        weight = settings.smoothing
        return (expr(unwanted_sql) + weight * prior) / (expr(labelled_sql) + weight)

    host_totals = _sum_counts(leaves, "host").select(
        "host", struct(*_COUNT_COLUMNS).alias("whole")
    )
    rest_of_host_rate = smooth_rate(
        "whole.unwanted - unwanted", "whole.labelled - labelled", settings.prior
    )
    purities = skew_join(
        _sum_counts(tree, *_PARENT_KEYS), host_totals, "host", sample_from=leaves
    ).select(
        *_PARENT_KEYS,
        smooth_rate("unwanted", "labelled", rest_of_host_rate).alias("purity"),
    )
    return checkpoint_and_release_shuffles(
        skew_join(tree.select(*_PARENT_KEYS, "shape"), purities, _PARENT_KEYS)
    )


def _extend_common_prefix(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by the longest common prefix of its paths' remaining segments.

    If a template has too few pages, all remaining segments are pooled, completing its paths in
    one step.
    """
    suffix = _segments_after(col("shape"), col("depth"))
    # The common prefix of the first and last paths in sort order is common to all of them.
    mismatches = zip_with("first", "last", lambda left, right: ~left.eqNullSafe(right))
    prefix_length = array_position(array_append(mismatches, True), True).cast("int") - 1
    nodes = checkpoint_and_release_shuffles(
        paths.groupBy(*_PARENT_KEYS)
        .agg(
            F.sum("pages").alias("pages"),
            F.min(suffix).alias("first"),
            F.max(suffix).alias("last"),
        )
        .select(
            *_PARENT_KEYS,
            when(col("pages") >= settings.min_pages, prefix_length).alias("shared"),
        )
    )
    new_segments = coalesce(
        F.slice(suffix, 1, "shared"), array_repeat(lit("*"), size(suffix))
    )
    return _extend_template(skew_join(paths, nodes, _PARENT_KEYS), new_segments).select(
        paths.columns
    )


def _descend_one_level(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by the branch assigned to its path's next segment, if there is one."""
    with_segment = checkpoint_and_release_shuffles(
        paths.withColumn("segment", get("shape", "depth"))
    )
    branches = _assign_branches(with_segment.filter("segment IS NOT NULL"), settings)
    with_branch = skew_join(with_segment, branches, [*_PARENT_KEYS, "segment"], "left")
    return _extend_template(with_branch, array_compact(array("branch"))).select(
        paths.columns
    )


def _extend_template(paths: DataFrame, segments: Column) -> DataFrame:
    return paths.withColumns(
        {
            "template": concat_ws("/", "template", segments),
            "depth": col("depth") + size(segments),
        }
    )


def _assign_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each `segment` under a template to the `branch` it is pooled or merged into."""
    pool = when(col("pages") < settings.min_pages, "*").otherwise(col("segment"))
    segments = checkpoint_and_release_shuffles(
        _sum_counts(paths, *_PARENT_KEYS, "segment").withColumn("pool", pool)
    )
    majority_label = expr("2 * unwanted > labelled")
    siblings = _sum_counts(segments, *_PARENT_KEYS, "pool").withColumn(
        "leaning", majority_label
    )

    # Two-proportion z-test against the most-labelled sibling with the same majority label.
    merge_targets = siblings.groupBy(*_PARENT_KEYS, "leaning").agg(
        F.max(struct("labelled", "pool", "unwanted")).alias("leader")
    )
    pooled_rate = "(unwanted + leader.unwanted) / (labelled + leader.labelled)"
    variance = (
        f"{pooled_rate} * (1 - {pooled_rate}) * (1 / labelled + 1 / leader.labelled)"
    )
    rate_diff = "unwanted / labelled - leader.unwanted / leader.labelled"
    should_merge = (
        f"labelled > 0 AND pow({rate_diff}, 2) <= {settings.max_z**2} * {variance}"
    )
    merged = skew_join(siblings, merge_targets, [*_PARENT_KEYS, "leaning"]).selectExpr(
        *_PARENT_KEYS, "pool", f"if({should_merge}, leader.pool, pool) AS branch"
    )
    return skew_join(
        segments.select(*_PARENT_KEYS, "segment", "pool"),
        merged,
        [*_PARENT_KEYS, "pool"],
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
