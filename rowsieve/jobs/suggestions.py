"""Predict values for profiles with a missing age or office.

One in five labelled profiles is held out of training and scored along with the incomplete
profiles, so prediction quality can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.jobs import people
from rowsieve.models.age import OLDEST, YOUNGEST, estimate_age, fit_age_model
from rowsieve.models.office import fit_office_model, suggest_office
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

HOLDOUT_MODULUS = 5


def _split_training_and_targets(
    labelled: DataFrame, unlabelled: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    is_holdout = F.col("profile_id") % HOLDOUT_MODULUS == 0
    targets = union_all(
        [
            labelled.filter(is_holdout).withColumn("role", F.lit("held_out")),
            unlabelled.withColumn("role", F.lit("missing")),
        ]
    )
    return labelled.filter(~is_holdout), targets.drop(label_col)


def age_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing ages from hire date and grade, training on ages in the valid range."""
    profiles = people.read(spark, data_dir, "person_profiles")
    age = F.col("age")
    training, targets = _split_training_and_targets(
        profiles.filter(age.between(YOUNGEST, OLDEST)),
        profiles.filter(age.isNull()),
        "age",
    )
    model = fit_age_model(training, Workspace(spark, "age-model"))
    return estimate_age(targets, model).select("profile_id", "role", "estimated_age")


def office_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing offices from the address, training on profiles with a known office."""
    profiles = people.read(spark, data_dir, "person_profiles")
    offices = (
        people.read(spark, data_dir, "offices").select("office").filter("office <> ''")
    )
    training, targets = _split_training_and_targets(
        lookup_join(profiles, offices, ["office"], "left_semi"),
        profiles.filter("office IS NULL OR office = ''"),
        "office",
    )
    model = fit_office_model(training, Workspace(spark, "office-model"))
    return suggest_office(targets, model, "role")
