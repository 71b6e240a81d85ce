"""Deterministic sorting and pagination that scale to any page depth and result size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    posexplode,
    when,
)

from reelfold.plans.joins import skew_join
from reelfold.plans.ordering import SortOrder, number_rows
from reelfold.plans.scratch import materialize

FILM_SORT_KEYS = ("title", "rating", "created")
PAGE_STATS_COLUMNS = ("count", "total_pages", "valid", "page_no", "prev", "next")

# Map each sort column to a bounded integer bucket that is non-decreasing in the column's value.
_BYTE_PREFIX_SQL = "bigint(conv(hex(rpad(binary({}), 3, X'00')), 16, 10))"
_SORT_BUCKET_SQL = {
    "id": _BYTE_PREFIX_SQL.format("id"),
    "title": _BYTE_PREFIX_SQL.format("title"),
    "rating": "if(rating IS NULL, 1002, floor(least(greatest(rating * 100, -1), 1001)))",
    "created": "unix_seconds(created) DIV 86400",
}


class SortSpec(NamedTuple):
    """A total sort `order` and a coarse range bucket (`band`), non-decreasing in that order."""

    order: SortOrder
    band: Column


class PaginationResult(NamedTuple):
    """The `rows` on each requested page, and the `stats` of every request, valid or not."""

    rows: DataFrame
    stats: DataFrame


def build_film_sort_order(sort_keys: Sequence[str]) -> list[Column]:
    """Build a sort order from keys like `-rating`, ignoring unknown keys. `id` breaks ties."""
    valid_keys = [key for key in sort_keys if key.removeprefix("-") in FILM_SORT_KEYS]
    return [
        *[_apply_sort_direction(col(key.removeprefix("-")), key) for key in valid_keys],
        asc("id"),
    ]


def normalize_sort_keys(ordering_sql: str) -> Column:
    """Drop unknown keys from a request's sort keys and keep only the first key per column."""
    valid_keys_sql = f"filter({ordering_sql}, key -> key RLIKE r'\\A-?({'|'.join(FILM_SORT_KEYS)})\\z')"
    columns_sql = f"transform({valid_keys_sql}, key -> ltrim('-', key))"
    return expr(
        f"filter({valid_keys_sql}, (key, at) -> array_position({columns_sql}, ltrim('-', key)) = at + 1)"
    )


def build_request_sort_spec(requests: DataFrame) -> SortSpec:
    """Build a single sort spec that sorts each request's films by its normalized `ordering`.

    There is one sort column per (position, key) pair in use, at most 18 in total. The column is
    null for requests that do not use the pair, so it does not affect their order.
    """
    used_keys = sorted(requests.select(posexplode("ordering")).distinct().collect())
    order = [
        _apply_sort_direction(
            expr(f"if(get(ordering, {pos}) = '{key}', {key.lstrip('-')}, NULL)"), key
        )
        for pos, key in used_keys
    ]
    leading_keys = [key for pos, key in used_keys if pos == 0]
    buckets = [
        when(get("ordering", 0) == key, _sort_bucket(key)) for key in leading_keys
    ]
    return SortSpec([*order, asc("id")], coalesce(*buckets, _sort_bucket("id")))


def build_id_desc_sort_spec() -> SortSpec:
    """Build the descending `id` sort spec used for the editors' lists."""
    return SortSpec([desc("id")], _sort_bucket("-id"))


def paginate(df: DataFrame, order: SortOrder, page_size: int) -> DataFrame:
    """Add the 1-based `page_no` and `position` within the page, plus `count` and `total_pages`."""
    return number_rows(df, [], order).selectExpr(
        *df.columns,
        *_page_position_exprs("row_no", page_size),
        "group_rows AS count",
        f"(group_rows + {page_size - 1}) DIV {page_size} AS total_pages",
    )


def compute_page_stats(
    requests: DataFrame, match_counts: DataFrame, page_size: int
) -> DataFrame:
    """Compute `PAGE_STATS_COLUMNS` for each `(request_id, page)`.

    `match_counts` holds the `count` for each request that has matches. A null or empty `page`
    selects the first page, and `last` selects the last. An empty result has one page.
    """
    page_sql = r"""CASE WHEN page IS NULL OR page = '' THEN 1
                     WHEN page = 'last' THEN total_pages
                     WHEN page RLIKE r'\A[0-9]+\z' THEN try_cast(page AS BIGINT) END"""
    return (
        requests.select("request_id", "page")
        .join(match_counts, "request_id", "left")
        .fillna({"count": 0})
        .selectExpr(
            "*",
            f"greatest(1, (count + {page_size - 1}) DIV {page_size}) AS total_pages",
        )
        .selectExpr(
            "*",
            f"if({page_sql} BETWEEN 1 AND total_pages, {page_sql}, NULL) AS page_no",
        )
        .selectExpr(
            "*",
            "page_no IS NOT NULL AS valid",
            "if(page_no > 1, page_no - 1, NULL) AS prev",
            "if(page_no < total_pages, page_no + 1, NULL) AS next",
        )
    )


def get_requested_pages(
    matches: DataFrame, requests: DataFrame, sort_spec: SortSpec, page_size: int
) -> PaginationResult:
    """Return the `id` and `position` of matches on each requested page, with `PAGE_STATS_COLUMNS`.

    Matches are materialized once and never globally sorted. The first pass counts rows per bucket
    to find the buckets that overlap the page and their row offsets. The second pass keeps only
    the rows in those buckets.
    """
    bucketed = materialize(matches.withColumn("band", sort_spec.band))
    request_window = Window.partitionBy("request_id")
    histogram = (
        bucketed.groupBy("request_id", "band")
        .agg(count("*").alias("in_band"))
        .withColumn(
            "through_band", F.sum("in_band").over(request_window.orderBy("band"))
        )
        .withColumn("count", F.sum("in_band").over(request_window))
        .withColumn("skipped", expr("through_band - in_band"))
    )
    overlaps_page_sql = f"skipped < page_no * {page_size} AND through_band > (page_no - 1) * {page_size}"
    # Also keep each request's first bucket (or a placeholder row) so that its stats are retained.
    buckets = materialize(
        compute_page_stats(requests, histogram, page_size)
        .withColumn("on_page", expr(overlaps_page_sql))
        .filter("on_page OR nvl(skipped, 0) = 0")
    )
    page_buckets = buckets.filter("on_page").select(
        "request_id", "band", "skipped", *PAGE_STATS_COLUMNS
    )
    candidates = materialize(skew_join(bucketed, page_buckets, ["request_id", "band"]))
    page_rows = (
        number_rows(candidates, ["request_id", "band"], sort_spec.order)
        .withColumnRenamed("page_no", "asked")
        .selectExpr("*", *_page_position_exprs("skipped + row_no", page_size))
        .filter("page_no = asked")
    )
    return PaginationResult(
        page_rows.select("request_id", "position", *PAGE_STATS_COLUMNS, "id"),
        buckets.filter("nvl(skipped, 0) = 0").select(
            "request_id", "page", *PAGE_STATS_COLUMNS
        ),
    )


def _page_position_exprs(row_number_sql: str, page_size: int) -> list[str]:
    offset_sql = f"({row_number_sql} - 1)"
    return [
        f"{offset_sql} DIV {page_size} + 1 AS page_no",
        f"int({offset_sql} % {page_size} + 1) AS position",
    ]


def _sort_bucket(sort_key: str) -> Column:
    bucket = expr(_SORT_BUCKET_SQL[sort_key.lstrip("-")])
    return -bucket if sort_key.startswith("-") else bucket


def _apply_sort_direction(column: Column, sort_key: str) -> Column:
    """Apply the key's sort direction. Nulls sort as largest, matching the catalog database."""
    return (
        column.desc_nulls_first()
        if sort_key.startswith("-")
        else column.asc_nulls_last()
    )
