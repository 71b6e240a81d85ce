"""Read the input tables with their declared schemas, from a directory or a database."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelfold.schemas import CATALOG_TABLES, TABLE_SCHEMAS
from reelfold.sources.versions import current_folders


class SchemaMismatchError(ValueError):
    """Raised when a table has a missing column, a type mismatch, or an undeclared column."""


def require_columns(
    actual_schema: StructType, expected_schema: StructType, table: str
) -> None:
    """Raise `SchemaMismatchError` if an expected column is missing or has the wrong type."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}, not {expected_type}"
        for column in expected_schema
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table path, `<folder>/<name>.parquet`, which may be a file or a directory.

    To chain jobs, prepend their output directories to `folder`, as in `edited,data`. The first
    one in which the table has been published takes precedence.
    """
    *output_dirs, base_dir = folder.split(",")
    for output_dir in output_dirs:
        if published_dirs := current_folders(spark, f"{output_dir}/{name}"):
            if len(published_dirs) > 1:
                raise ValueError(
                    f"{output_dir}/{name} has been merged into; read it as a StoredTable."
                )
            return published_dirs[0]
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_table_path(spark, folder, name)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream an input table's files, oldest first. By default one micro-batch reads them all."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only when its path is a glob pattern.
    parent, _, basename = resolve_table_path(spark, folder, name).rpartition("/")
    return reader.parquet(f"{parent}/{{{basename}}}")


def read_requests(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Read the saved search requests for one endpoint."""
    return read_table(spark, folder, "search_requests").filter(
        col("endpoint") == endpoint
    )


class CatalogSource(Protocol):
    """A data source that provides the catalog tables."""

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table's declared columns. Raises `SchemaMismatchError` if one is missing or mistyped."""


@dataclass(frozen=True)
class ParquetSource:
    """Parquet tables in a directory."""

    folder: str

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        df = spark.read.parquet(
            resolve_table_path(spark, self.folder, name), mergeSchema=True
        )
        require_columns(df.schema, TABLE_SCHEMAS[name], name)
        return df.select(*TABLE_SCHEMAS[name].names)


@dataclass(frozen=True)
class JdbcSource:
    """Tables in a database schema, each read over JDBC as `partitions` ranges of its UUID key.

    `properties` is passed through to the JDBC reader: user, password, fetchsize and so on.
    """

    url: str = field(repr=False)
    namespace: str = "content"
    partitions: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def scan(
        self, spark: SparkSession, name: str, query: str | None = None
    ) -> DataFrame:
        """Read the whole table, or only the rows selected by pushing down the SQL `query`."""
        df = spark.read.jdbc(
            self.url,
            f"({query}) selected" if query else f"{self.namespace}.{name}",
            predicates=self.id_ranges(),
            properties={"fetchsize": "10000", **self.properties},
        )
        df = df.toDF(*[column.lower() for column in df.columns])
        require_columns(df.schema, TABLE_SCHEMAS[name], name)
        return df.select(*TABLE_SCHEMAS[name].names)

    def id_ranges(self) -> list[str]:
        """Return partition predicates that cover each id once and split random UUIDs evenly."""
        bounds = [
            f"'{partition * 2**32 // self.partitions:08x}-0000-0000-0000-000000000000'"
            for partition in range(1, self.partitions)
        ]
        lower = ["1 = 1", *[f"id >= {bound}" for bound in bounds]]
        upper = [*[f"id < {bound}" for bound in bounds], "1 = 1"]
        return [f"{low} AND {high}" for low, high in zip(lower, upper)]


def open_source(location: str | CatalogSource) -> CatalogSource:
    """Return the source for a configured location: a `jdbc:` URL or a directory."""
    if not isinstance(location, str):
        return location
    return (
        JdbcSource(location)
        if location.startswith("jdbc:")
        else ParquetSource(location)
    )


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables. Link tables may reference rows that do not exist."""

    film_work: DataFrame
    genre: DataFrame
    person: DataFrame
    genre_film_work: DataFrame
    person_film_work: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Catalog":
        """Return a copy of this catalog with the given tables replaced."""
        return replace(self, **tables)


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read the catalog from a directory, assuming its files match the declared schemas."""
    return Catalog(**{name: read_table(spark, folder, name) for name in CATALOG_TABLES})


def scan_catalog(spark: SparkSession, location: str | CatalogSource) -> Catalog:
    """Read the catalog from a directory or database, validating each table's schema."""
    source = open_source(location)
    return Catalog(**{name: source.scan(spark, name) for name in CATALOG_TABLES})
