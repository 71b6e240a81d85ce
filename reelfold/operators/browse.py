"""Search, filter and paginate batches of list requests from the public film API and admin pages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, lit, lower

from reelfold.functions.times import format_timestamp
from reelfold.operators import paging
from reelfold.operators.documents import CARD_LISTS, CARD_VALUES, film_cards
from reelfold.operators.relations import keyed, only_films
from reelfold.operators.substring import (
    find_terms,
    match_requests,
    explode_request_terms,
)
from reelfold.plans.frames import union_all
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.plans.sizes import with_size_stats
from reelfold.sources.tables import Catalog

API_PAGE_SIZE = 50
ADMIN_PAGE_SIZE = 100


class FilmListing(NamedTuple):
    """The film cards on each requested page, and the requests whose page does not exist."""

    cards: DataFrame
    invalid_requests: DataFrame


def search_films(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return the films that match each request on title, creation time or genre names."""
    request_terms = explode_request_terms(requests)
    links = catalog.genre_film_work.selectExpr("film_work_id AS id", "genre_id")
    genre_matches = keyed(
        find_terms(catalog.genre, [lower("name")], request_terms), "genre", "term"
    )
    matches_via_genre = skew_join(
        links, with_size_stats(genre_matches), "genre_id"
    ).select("id", "term")
    direct_matches = find_terms(
        catalog.film_work, [lower("title"), format_timestamp("created")], request_terms
    )
    return match_requests(
        catalog.film_work, request_terms, direct_matches.union(matches_via_genre)
    )


def search_film_text(films: DataFrame, requests: DataFrame) -> DataFrame:
    """Search films by title, description or id for each request, filtering on exact type."""
    search_columns = [lower("title"), lower("description"), lower("id")]
    return _search(films, requests, search_columns, exact="type")


def search_persons(persons: DataFrame, requests: DataFrame) -> DataFrame:
    """Search persons by name, creation time or id for each request, filtering on exact name."""
    search_columns = [lower("full_name"), format_timestamp("created"), lower("id")]
    return _search(persons, requests, search_columns, exact="full_name")


def filter_by_value(df: DataFrame, column: str, requests: DataFrame) -> DataFrame:
    """Return the rows whose `column` equals a request's `exact_value`, with its `request_id`."""
    return skew_join(
        df, requests.selectExpr("request_id", f"exact_value AS {column}"), column
    )


def get_filter_options(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of `column` as filter options, with their row counts."""
    counts = df.groupBy(column).count()
    return counts.selectExpr(
        f"'{column}' AS filter_name", f"{column} AS choice", "count AS row_count"
    )


def join_film_cards(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Join each row to its film card on `id`. Cards are built only for the referenced films."""
    requested = with_size_stats(df)
    cards = film_cards(only_films(catalog, requested))
    passthrough_columns = [name for name in df.columns if name != "id"]
    return skew_join(requested, cards, "id").select(
        *passthrough_columns, *CARD_VALUES, *CARD_LISTS
    )


def list_films(
    catalog: Catalog, requests: DataFrame, page_size: int = API_PAGE_SIZE
) -> FilmListing:
    """Search, sort and paginate the films for each `(request_id, terms, ordering, page)`."""
    queries = requests.select("request_id", "terms", "ordering")
    queries = queries.withColumn("ordering", paging.normalize_sort_keys("ordering"))
    key_columns = ["request_id", "ordering", "id", *paging.FILM_SORT_KEYS]
    matches = search_films(catalog, queries).select(*key_columns)
    pages = paging.get_requested_pages(
        matches, requests, paging.build_request_sort_spec(queries), page_size
    )
    cards = join_film_cards(materialize(pages.rows.drop("valid", "page_no")), catalog)
    invalid_requests = pages.stats.filter("NOT valid").select(
        "request_id", "page", "total_pages"
    )
    return FilmListing(cards, invalid_requests)


def list_rows(
    df: DataFrame,
    matches: DataFrame,
    requests: DataFrame,
    page_size: int = ADMIN_PAGE_SIZE,
) -> DataFrame:
    """Return the rows of `df` on each requested page of `matches`, in admin order (id descending)."""
    match_keys = matches.select("request_id", "id")
    pages = paging.get_requested_pages(
        match_keys, requests, paging.build_id_desc_sort_spec(), page_size
    )
    page_columns = ["request_id", "position", "count"]
    return (
        with_size_stats(pages.rows.select(*page_columns, "id"))
        .join(df, "id")
        .select(*page_columns, *df.columns)
    )


def list_genres(genres: DataFrame) -> DataFrame:
    """Paginate genres for each `listing`: admin by descending id, API by ascending id."""
    listings = {
        "admin": (desc("id"), ADMIN_PAGE_SIZE),
        "api": (asc("id"), API_PAGE_SIZE),
    }
    genre_names = genres.select("id", "name")
    paginated = union_all(
        paging.paginate(genre_names, [order], page_size).withColumn(
            "listing", lit(name)
        )
        for name, (order, page_size) in listings.items()
    )
    return paginated.select(
        "listing", "page_no", "position", "count", "total_pages", "id", "name"
    )


def _search(
    df: DataFrame, requests: DataFrame, search_columns: list[Column], exact: str
) -> DataFrame:
    request_terms = explode_request_terms(requests)
    return match_requests(
        df, request_terms, find_terms(df, search_columns, request_terms), exact
    )
