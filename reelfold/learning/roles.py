"""Predict a credit's role from the same person's roles in other films."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from reelfold.learning.holdout import (
    FitResult,
    build_holdout_report,
    hit_rate,
    split_by_film,
)
from reelfold.plans.joins import skew_join
from reelfold.plans.scratch import materialize
from reelfold.schemas import ROLES


def predict_credit_roles(credits: DataFrame) -> FitResult:
    """Predict `(id, split, predicted_role)` for credits whose role is null or in `ROLES`.

    The model counts each person's training credits per role and predicts their most common role.
    Ties, and people unseen in training, are resolved by overall role frequency. The baseline
    always predicts the most common role overall.
    """
    examples = credits.filter(isnull("role") | col("role").isin(*ROLES)).select(
        "id",
        "person_id",
        "role",
        split_by_film("film_work_id", "role IS NOT NULL").alias("split"),
    )
    role_counts = materialize(
        examples.filter("split = 'train'")
        .groupBy("person_id")
        .agg(*[expr(f"count_if(role = '{role}') AS {role}") for role in ROLES])
    )
    role_totals = role_counts.agg(
        *[expr(f"nvl(sum({role}), 0) AS {role}") for role in ROLES]
    ).first()
    roles_by_frequency = sorted(ROLES, key=lambda role: role_totals[role])
    candidates = ", ".join(
        f"struct(nvl({role}, 0) AS seen, {priority} AS preference, '{role}' AS role)"
        for priority, role in enumerate(roles_by_frequency)
    )
    predictions = skew_join(examples, role_counts, "person_id", "left").withColumn(
        "predicted_role", expr(f"greatest({candidates}).role")
    )
    report = build_holdout_report(
        predictions,
        "accuracy",
        model=hit_rate(expr("role = predicted_role")),
        baseline=hit_rate(col("role") == roles_by_frequency[-1]),
    )
    return FitResult(predictions.select("id", "split", "predicted_role"), report)
