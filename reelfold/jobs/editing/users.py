"""Jobs that create and look up user accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelfold.operators import accounts
from reelfold.operators.relations import lookup_by_key
from reelfold.sources.output import Output
from reelfold.sources.tables import read_table


def provision_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a user for each login with a new email and return whether each login is allowed."""
    out = Output(spark, out_dir)
    profiles = read_table(spark, data_dir, "login_profiles")
    users = accounts.provision_users(read_table(spark, data_dir, "app_users"), profiles)
    logins = accounts.evaluate_logins(out.publish("app_users", users), profiles)
    out.publish("unmatched_profiles", logins.unmatched)
    return logins.decisions


def import_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create users from a list of emails and return the `outcome` of each row."""
    out = Output(spark, out_dir)
    users = read_table(spark, data_dir, "app_users")
    classified = accounts.classify_import_rows(
        users, read_table(spark, data_dir, "login_profiles")
    )
    import_rows = out.publish_verdicts(
        "imports", classified, expr("outcome = 'created'")
    )
    out.publish("app_users", accounts.import_users(users, import_rows))
    return import_rows.drop("verdict")


def lookup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored accounts whose id matches a login profile id, ignoring its case."""
    keys = read_table(spark, data_dir, "login_profiles").selectExpr("lower(id) AS id")
    return lookup_by_key(read_table(spark, data_dir, "app_users"), keys)
