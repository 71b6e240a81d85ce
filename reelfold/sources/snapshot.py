"""Full catalog snapshots, written in the input layout so that any job can read them."""

from reelfold import files
from reelfold.plans.frames import run_concurrently
from reelfold.schemas import CATALOG_TABLES
from reelfold.sources.tables import Catalog, read_catalog


def write_snapshot(catalog: Catalog, output_dir: str) -> Catalog:
    """Write the five tables to a new `output_dir`, add a `_SUCCESS` marker, and read them back.

    The tables are copied concurrently to minimize drift between them when the source is a live
    database.
    """
    spark = catalog.film_work.sparkSession
    run_concurrently(
        spark,
        lambda name: catalog[name].write.parquet(f"{output_dir}/{name}.parquet"),
        CATALOG_TABLES,
    )
    files.touch(spark, f"{output_dir}/_SUCCESS")
    return read_catalog(spark, output_dir)
