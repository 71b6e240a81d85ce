"""Data quality checks for value and key constraints that a database enforces but Parquet cannot."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from reelfold.functions.values import labels_where
from reelfold.plans.frames import union_all
from reelfold.schemas import CATALOG_TABLES, LINK_TABLES
from reelfold.sources.tables import Catalog

VALID_RATING_CONDITION = "rating BETWEEN 0 AND 10"


class ValidationRule(NamedTuple):
    """A rule that reports `problem` for `column` when the SQL condition `broken` is true."""

    column: str
    problem: str
    broken: str

    @property
    def reason(self) -> str:
        return f"{self.column}:{self.problem}"


def required_text_rules(column: str, max_length: int) -> list[ValidationRule]:
    """Return rules requiring non-blank text of at most `max_length` code points."""
    return [
        ValidationRule(column, "blank", f"{column} IS NULL OR trim({column}) = ''"),
        ValidationRule(column, "too_long", f"length({column}) > {max_length}"),
    ]


VALIDATION_RULES = {
    "film_work": [
        *required_text_rules("title", 255),
        *required_text_rules("type", 100),
        ValidationRule("rating", "out_of_range", f"NOT {VALID_RATING_CONDITION}"),
    ],
    "genre": required_text_rules("name", 255),
    "person": required_text_rules("full_name", 255),
}


def check_fields(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add `reasons`, a sorted array of each row's rule violations, such as `title:blank`."""
    reasons = labels_where({rule.reason: expr(rule.broken) for rule in rules})
    return df.withColumn("reasons", reasons)


def edit_sets_field_sql(field: str) -> str:
    """Return SQL that is true if an edit is an insert, or an update that sets `field`."""
    return f"(op = 'insert' OR (op = 'update' AND array_contains(set_fields, '{field}') IS TRUE))"


def edit_validation_errors() -> Column:
    """Return an array column of the rule violations among the fields that an edit sets."""
    return labels_where(
        {
            rule.reason: expr(
                f"entity = '{table}' AND {edit_sets_field_sql(rule.column)} AND ({rule.broken})"
            )
            for table, rules in VALIDATION_RULES.items()
            for rule in rules
        }
    )


def validate_edits(edits: DataFrame) -> DataFrame:
    """Return distinct film, genre and person inserts and updates, with `valid` and `reasons`."""
    writes = edits.filter(col("entity").isin(*VALIDATION_RULES)).filter(
        "op IN ('insert', 'update')"
    )
    validated = writes.distinct().withColumn("reasons", edit_validation_errors())
    return validated.withColumn("valid", expr("size(reasons) = 0"))


def count_nulls(df: DataFrame, table: str) -> DataFrame:
    """Compute `row_count` and `null_count` per column in one pass. An empty table gives zeros."""
    counts = df.selectExpr(
        "count(*) AS row_count",
        *[f"count_if({name} IS NULL) AS {name}" for name in df.columns],
    )
    unpivoted = counts.unpivot("row_count", df.columns, "column_name", "null_count")
    return unpivoted.selectExpr(
        f"'{table}' AS table_name", "column_name", "row_count", "null_count"
    )


def check_keys(catalog: Catalog, edits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Report duplicate ids (including pending inserts), orphaned links and duplicate emails.

    `accounts` holds every known `(email, id)` pair.
    """
    violations = [
        _find_duplicate_ids(catalog, edits),
        _find_orphan_links(catalog),
        _find_duplicate_emails(accounts),
    ]
    columns = [
        "problem",
        "table_name",
        "column_name",
        "key_value",
        "count AS occurrences",
    ]
    return union_all(violations).selectExpr(*columns)


def _find_duplicate_ids(catalog: Catalog, edits: DataFrame) -> DataFrame:
    existing_ids = [
        catalog[table].selectExpr(f"'{table}' AS table_name", "id AS key_value")
        for table in CATALOG_TABLES
    ]
    pending_ids = (
        edits.filter("op = 'insert'")
        .filter(col("entity").isin(*CATALOG_TABLES))
        .selectExpr("entity AS table_name", "target_id AS key_value", "seq")
        .distinct()
    )
    counts = (
        union_all([*existing_ids, pending_ids])
        .groupBy("table_name", "key_value")
        .count()
    )
    duplicates = counts.filter("count > 1 AND key_value IS NOT NULL")
    return duplicates.selectExpr("*", "'duplicate' AS problem", "'id' AS column_name")


def _find_orphan_links(catalog: Catalog) -> DataFrame:
    return union_all(
        catalog[link_table]
        .selectExpr(f"{parent}_id AS key_value")
        .dropna()
        .groupBy("key_value")
        .count()
        .join(catalog[parent].selectExpr("id AS key_value"), "key_value", "left_anti")
        .selectExpr(
            "*",
            "'orphan' AS problem",
            f"'{link_table}' AS table_name",
            f"'{parent}_id' AS column_name",
        )
        for link_table, table in LINK_TABLES.items()
        for parent in ("film_work", table)
    )


def _find_duplicate_emails(accounts: DataFrame) -> DataFrame:
    email_id_pairs = accounts.selectExpr("email AS key_value", "id").dropna().distinct()
    duplicates = email_id_pairs.groupBy("key_value").count().filter("count > 1")
    return duplicates.selectExpr(
        "*",
        "'shared' AS problem",
        "'app_users' AS table_name",
        "'email' AS column_name",
    )
