"""Estimate a person's age from their hire date and grade."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.storage import Workspace

YOUNGEST, OLDEST = 16, 100

# Inputs are clamped to these bounds so that an outlier, like a mistyped date, cannot skew the fit.
_FIRST_YEAR = 1960
_LAST_YEAR = 2040
_TOP_GRADE = 12

# Age is modelled as a linear spline of the hire year, with a knot every five years.
_SPLINE_KNOTS = range(_FIRST_YEAR, _LAST_YEAR, 5)

# Just enough regularization to give a unique solution when features are collinear.
_RIDGE_PENALTY = 1e-3


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _with_quarter_and_grade(profiles_df: DataFrame) -> DataFrame:
    """Add the model's only inputs: the hire quarter as a fractional year, and the grade."""
    hire_year = F.year("hired_on") + (F.quarter("hired_on") - 1) / 4
    return profiles_df.withColumns(
        {
            "_hired": _clamp(hire_year, _FIRST_YEAR, _LAST_YEAR),
            "_grade": _clamp(F.col("grade"), 0, _TOP_GRADE),
        }
    )


def _with_features(df: DataFrame) -> DataFrame:
    # Grade is more predictive when the date is null and vice versa, so add an interaction for each.
    features = [
        *(f"greatest(_hired - {knot}, 0)" for knot in _SPLINE_KNOTS),
        *(f"_grade <=> {grade}" for grade in range(_TOP_GRADE + 1)),
        "_hired IS NULL",
        "_hired IS NULL AND _grade IS NULL",
        "if(_hired IS NULL, coalesce(_grade, 0), 0)",
        f"if(_grade IS NULL, greatest(_hired - {_FIRST_YEAR}, 0), 0)",
    ]
    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    return df.withColumn("features", array_to_vector(F.expr(f"array({features_sql})")))


def fit_age_model(
    training_df: DataFrame, workspace: Workspace
) -> LinearRegressionModel | None:
    """Fit a regression of `age` on `hired_on` and `grade`, or return None if there are no rows.

    Profiles with identical features are first aggregated into weighted rows. This gives the same
    least-squares fit from one narrow scan, using sums that do not depend on row order.
    """
    aggregated_df, metrics = workspace.save_measuring(
        _with_quarter_and_grade(training_df)
        .groupBy("_hired", "_grade")
        .agg(F.avg("age").alias("label"), F.count("*").alias("weight")),
        "age-cells",
        F.count("*").alias("n_cells"),
    )
    if not metrics["n_cells"]:
        return None
    regression = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    return regression.fit(_with_features(aggregated_df.orderBy("_hired", "_grade")))


def estimate_age(
    profiles_df: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add `estimated_age`, an integer clamped to the plausible age range."""
    if model is None:
        return profiles_df.withColumn("estimated_age", F.lit(None).cast("int"))
    predictions_df = model.transform(
        _with_features(_with_quarter_and_grade(profiles_df))
    )
    estimate = F.round(
        F.greatest(F.least("prediction", F.lit(OLDEST)), F.lit(YOUNGEST))
    )
    return predictions_df.select(
        *profiles_df.columns, estimate.cast("int").alias("estimated_age")
    )
