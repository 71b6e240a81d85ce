"""Data quality checks for stored rows, keys and incoming edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelfold.operators import quality
from reelfold.plans.frames import run_concurrently, union_all
from reelfold.sources.output import Output
from reelfold.sources.tables import read_catalog, read_table


def check_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per validation rule violated by a stored film, genre or person.

    Also writes each table, split into accepted and rejected rows.
    """
    out = Output(spark, out_dir)

    def validate_table(table: str) -> DataFrame:
        validated = quality.check_fields(
            read_table(spark, data_dir, table), quality.VALIDATION_RULES[table]
        )
        published = out.publish_verdicts(table, validated, expr("size(reasons) = 0"))
        rejected = published.filter("verdict = 'rejected'")
        return rejected.selectExpr(
            f"'{table}' AS table_name", "id", "explode(reasons) AS reason"
        )

    return union_all(
        run_concurrently(spark, validate_table, quality.VALIDATION_RULES).values()
    ).selectExpr(
        "table_name",
        "id",
        "split_part(reason, ':', 1) AS column_name",
        "split_part(reason, ':', 2) AS problem",
    )


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, orphaned links and emails shared by multiple users."""
    accounts = union_all(
        read_table(spark, data_dir, name).select("email", "id")
        for name in ("app_users", "login_profiles")
    )
    edits = read_table(spark, data_dir, "catalog_edits")
    return quality.check_keys(read_catalog(spark, data_dir), edits, accounts)


def validate_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the values of each film, genre and person edit, listing all rejection reasons."""
    validated = quality.validate_edits(read_table(spark, data_dir, "catalog_edits"))
    edits = Output(spark, out_dir).publish_verdicts("edits", validated, col("valid"))
    return edits.select("seq", "entity", "valid", "reasons")
