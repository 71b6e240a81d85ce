"""The train/test split and evaluation report format shared by the models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, expr, lit


class FitResult(NamedTuple):
    """Predictions for every row, and a one-row report comparing the test metric to a baseline."""

    predictions: DataFrame
    report: DataFrame


def split_by_film(film_id_col: str, labelled_condition: str) -> Column:
    """Assign `unlabelled`, `test` or `train`, splitting by film id so no film is in both sets."""
    return expr(
        f"""CASE WHEN ({labelled_condition}) IS NOT TRUE THEN 'unlabelled'
                 WHEN right({film_id_col}, 1) IN ('0', '1', '2') THEN 'test' ELSE 'train' END"""
    )


def build_holdout_report(
    predictions: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    """Evaluate the `model` and `baseline` aggregate expressions on the test split."""
    return predictions.filter("split = 'test'").agg(
        lit(metric).alias("metric"),
        count("*").alias("test_rows"),
        model.alias("model"),
        baseline.alias("baseline"),
    )


def hit_rate(is_hit: Column) -> Column:
    """Return the fraction of rows where `is_hit` is true."""
    return avg(is_hit.cast("double"))
