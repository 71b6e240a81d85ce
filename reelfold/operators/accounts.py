"""Create user accounts from login service profiles and import lists."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, size, when

from reelfold.functions.values import (
    derived_uuid,
    is_uuid,
    labels_where,
    normalize_email,
)
from reelfold.plans.joins import flag_matches, skew_join
from reelfold.schemas import LONG, TABLE_SCHEMAS, struct

MAX_TEXT_LENGTH = 255

# The user columns plus the `seq` of the profile that created the user (null for existing users).
ACCOUNT_SCHEMA = struct(
    **{field.name: field.dataType for field in TABLE_SCHEMAS["app_users"]},
    created_seq=LONG,
)


class LoginResult(NamedTuple):
    """The login decision for each profile, and the failure reasons for those matching no user."""

    decisions: DataFrame
    unmatched: DataFrame


def profile_validation_errors() -> Column:
    """Return an array of a profile's field validation errors, empty if it is valid."""
    error_conditions = {
        "id:malformed": ~is_uuid("id", lower_case_only=True),
        "is_active:missing": isnull("is_active"),
    }
    for name in ("email", "first_name", "last_name"):
        error_conditions[f"{name}:missing"] = isnull(name)
        error_conditions[f"{name}:too_long"] = expr(
            f"length({name}) > {MAX_TEXT_LENGTH}"
        )
    return labels_where(error_conditions)


def build_new_accounts(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Build an account for each new email from its first valid profile with an unused id."""
    valid_profiles = profiles.filter(size(profile_validation_errors()) == 0).selectExpr(
        "*", "coalesce(is_superuser, false) AS is_admin", "seq AS created_seq"
    )
    candidates = valid_profiles.select(*ACCOUNT_SCHEMA.names)
    for key in ("email", "id"):
        candidates = skew_join(
            candidates, users.select(key), key, "left_anti", sample_from=profiles
        )
    return deduplicate_accounts(candidates, "email")


def deduplicate_accounts(accounts: DataFrame, key: str) -> DataFrame:
    """Keep the account with the lowest `created_seq` for each value of `key`."""
    earliest = min_by(F.struct(*ACCOUNT_SCHEMA.names), "created_seq").alias("first")
    return accounts.groupBy(key).agg(earliest).select("first.*")


def provision_users(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Append a user for each id that was first to claim a new email; keep existing users as is."""
    new_accounts = deduplicate_accounts(build_new_accounts(profiles, users), "id")
    return users.unionByName(new_accounts, allowMissingColumns=True)


def evaluate_logins(accounts: DataFrame, profiles: DataFrame) -> LoginResult:
    """Match each distinct profile to the account that owned its email at login time.

    A login is admitted if that account is active, regardless of the profile's own `is_active`.
    """
    attempts = profiles.select(
        "seq", "id", "email", profile_validation_errors().alias("reasons")
    ).distinct()
    email_owners = accounts.selectExpr(
        "email", "struct(id, is_admin, is_active, created_seq) AS owner"
    )
    with_owner = skew_join(
        attempts, email_owners, "email", "left", sample_from=profiles
    ).withColumn("owner", expr("if(owner.created_seq > seq, NULL, owner)"))
    decisions = with_owner.selectExpr(
        "seq",
        "owner.id AS user_id",
        "owner.is_admin",
        "owner.created_seq <=> seq AS created",
        "owner.is_active IS TRUE AS admitted",
    )
    account_ids = accounts.selectExpr(
        "id", "true AS id_held", "created_seq AS held_since"
    )
    reasons = """CASE WHEN size(reasons) > 0 THEN reasons
                      WHEN id_held AND (held_since > seq) IS NOT TRUE THEN array('id:taken')
                      ELSE array('email:claimed') END AS reasons"""
    without_owner = with_owner.filter("owner IS NULL")
    unmatched = skew_join(
        without_owner, account_ids, "id", "left", sample_from=profiles
    )
    return LoginResult(decisions, unmatched.selectExpr("seq", "id", "email", reasons))


def classify_import_rows(users: DataFrame, import_rows: DataFrame) -> DataFrame:
    """Give each distinct `(seq, email, is_superuser)` an `outcome`, and a `user_id` if created."""
    normalized = import_rows.select(
        "seq", normalize_email(col("email")).alias("email"), "is_superuser"
    )
    first_occurrences = normalized.groupBy("email").agg(F.min("seq").alias("first_seq"))
    emails = flag_matches(
        first_occurrences, users.select("email"), "taken", sample_from=users
    )
    outcome = f"""CASE WHEN email IS NULL OR email = '' THEN 'empty'
                       WHEN length(email) > {MAX_TEXT_LENGTH} THEN 'too_long'
                       WHEN taken OR first_seq < seq THEN 'duplicate' ELSE 'created' END"""
    joined = skew_join(
        normalized.distinct(), emails, "email", "left", sample_from=normalized
    )
    is_created = col("outcome") == "created"
    return joined.withColumn("outcome", expr(outcome)).select(
        "seq",
        "email",
        "outcome",
        when(is_created, expr("is_superuser IS TRUE")).alias("is_admin"),
        when(is_created, derived_uuid("seq", "email")).alias("user_id"),
    )


def import_users(users: DataFrame, classified_rows: DataFrame) -> DataFrame:
    """Append an active user with empty names for each created row; keep existing users as is."""
    new_users = classified_rows.filter("outcome = 'created'").selectExpr(
        "user_id AS id",
        "email",
        "true AS is_active",
        "is_admin",
        "'' AS first_name",
        "'' AS last_name",
    )
    return users.unionByName(new_users)
