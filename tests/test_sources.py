import pyarrow.parquet as pq
import pytest
from reelfold.jobs.browse.extracts import snapshot_catalog
from reelfold.jobs.index.extracting import incremental_extract
from reelfold.jobs.sql import load_sql
from reelfold.jobs.state import LAST_SYNCED
from reelfold.schemas import CATALOG_TABLES, FEEDS
from reelfold.sources.polling import fetch_incremental_catalog
from reelfold.sources.tables import (
    JdbcSource,
    SchemaMismatchError,
    open_source,
    read_table,
)
from tests import made_up
from tests.compare import assert_same_rows, run_sql, read_table_records


@pytest.mark.parametrize("problem", ["missing", "string"])
def test_snapshot_writes_nothing_on_schema_mismatch(spark, tmp_path, problem):
    input_dir = made_up.write_tables(tmp_path / "in")
    films = made_up.make_arrow_table("film_work", [made_up.film(1)]).drop_columns(
        "rating"
    )
    if problem == "string":
        films = films.append_column("rating", [["7.5"]])
    pq.write_table(films, f"{input_dir}/film_work.parquet")
    with pytest.raises(SchemaMismatchError, match=f"rating is {problem}, not double"):
        snapshot_catalog(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the dirty test tables with a constant film rating, since Derby cannot store NaN."""
    tables = made_up.generate_dirty_tables(seed=1)
    tables["film_work"] = [film | {"rating": 7.5} for film in tables["film_work"]]
    return made_up.write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="module")
def url(spark, folder, tmp_path_factory) -> str:
    """Load the catalog into Spark's embedded Derby (in-JVM, no open port) and return its JDBC URL."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:catalog;create=true"
    for name in CATALOG_TABLES:
        table_df = read_table(spark, folder, name)
        columns = [column.upper() for column in table_df.columns]
        key_column_types = ", ".join(
            f"{column} VARCHAR(40)" for column in columns if column.endswith("ID")
        )
        writer = table_df.toDF(*columns).write.option(
            "createTableColumnTypes", key_column_types
        )
        writer.jdbc(url, f"content.{name}")
    return url


def test_jdbc_scan_reads_full_table_partitioned_by_key_range(spark, folder, url):
    assert open_source(url) == JdbcSource(url)
    people_df = JdbcSource(url, partitions=5).scan(spark, "person")
    assert people_df.selectExpr("spark_partition_id()").distinct().count() == 5
    assert_same_rows(people_df, read_table_records(folder, "person"))


def test_jdbc_incremental_extract_fetches_only_affected_rows(
    spark, folder, url, tmp_path
):
    source = JdbcSource(url, partitions=2)
    expected = run_sql(load_sql("incremental_extract"), folder)
    fetched_catalog = fetch_incremental_catalog(
        spark, source, dict.fromkeys(FEEDS, LAST_SYNCED)
    )
    assert fetched_catalog.film_work.count() == expected[
        "table_name"
    ].to_pylist().count("film_work")
    assert_same_rows(incremental_extract(spark, source, str(tmp_path)), expected)
    assert incremental_extract(spark, source, str(tmp_path)).isEmpty()
