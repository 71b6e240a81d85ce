"""Jobs that compute responses to saved film API and admin page requests."""

from pyspark.sql import DataFrame, SparkSession

from reelfold.operators import browse, paging
from reelfold.plans.frames import union_all
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_requests, read_table


def api_film_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the requested page of film cards for each list request, with pagination metadata.

    Requests for a page that does not exist are written to `invalid_requests`.
    """
    requests = read_requests(spark, data_dir, "api_list")
    listing = browse.list_films(read_catalog(spark, data_dir), requests)
    Output(spark, out_dir).publish("invalid_requests", listing.invalid_requests)
    return listing.cards


def api_film_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film card for each detail request. Unknown ids produce no row."""
    requests = read_requests(spark, data_dir, "api_detail")
    requested_ids = requests.selectExpr("request_id", "lower(target_id) AS id")
    return browse.join_film_cards(requested_ids, read_catalog(spark, data_dir))


def search_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all films matching each list request on title, creation time or genre names."""
    requests = read_requests(spark, data_dir, "api_list").select("request_id", "terms")
    matches = browse.search_films(read_catalog(spark, data_dir), requests)
    return matches.select("request_id", "id", "title")


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, page count, and previous and next pages for each list request."""
    requests = read_requests(spark, data_dir, "api_list")
    match_counts = search_films(spark, data_dir).groupBy("request_id").count()
    stats = paging.compute_page_stats(requests, match_counts, browse.API_PAGE_SIZE)
    return stats.select("request_id", *paging.PAGE_STATS_COLUMNS)


def paginate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every film a page and position by descending rating, then title, for a full export."""
    films = read_table(spark, data_dir, "film_work").select("id", "title", "rating")
    paginated_df = paging.paginate(
        films, paging.build_film_sort_order(["-rating", "title"]), browse.API_PAGE_SIZE
    )
    return paginated_df.drop("count", "total_pages")


def genre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all genres, once in admin list order and once in API order."""
    return browse.list_genres(read_table(spark, data_dir, "genre"))


def search_film_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all films matching each admin search on title, description or id, filtered by type."""
    films = read_table(spark, data_dir, "film_work")
    matches = browse.search_film_text(
        films, _read_admin_searches(spark, data_dir, "admin_films")
    )
    return matches.select("request_id", "id", "title")


def search_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all people matching each admin search on name, creation time or id."""
    persons = read_table(spark, data_dir, "person")
    matches = browse.search_persons(
        persons, _read_admin_searches(spark, data_dir, "admin_persons")
    )
    return matches.select("request_id", "id", "full_name")


def admin_film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matching films for each admin request."""
    films = read_table(spark, data_dir, "film_work")
    display_df = films.select(
        "id", "title", "type", "creation_date", "rating", "created", "modified"
    )
    requests = read_requests(spark, data_dir, "admin_films")
    return browse.list_rows(display_df, search_film_text(spark, data_dir), requests)


def admin_person_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of matching people for each admin request."""
    persons = read_table(spark, data_dir, "person")
    requests = read_requests(spark, data_dir, "admin_persons")
    return browse.list_rows(persons, search_persons(spark, data_dir), requests)


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admin filter options for film type and person name, with counts."""
    return union_all(
        browse.get_filter_options(read_table(spark, data_dir, table), column)
        for table, column in (("film_work", "type"), ("person", "full_name"))
    )


def filter_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films matching each admin request's type filter, ignoring search terms."""
    films = read_table(spark, data_dir, "film_work").select("id", "title", "type")
    matches = browse.filter_by_value(
        films, "type", _read_admin_searches(spark, data_dir, "admin_films")
    )
    return matches.select("request_id", "id", "title", "type")


def _read_admin_searches(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    return read_requests(spark, data_dir, endpoint).select(
        "request_id", "terms", "exact_value"
    )
