"""Suggest a person's office from their home address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

# Number of leading postcode characters that identify a district.
_DISTRICT_PREFIX_LENGTH = 3


def _explode_areas(profiles_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each address into one row per non-null area, from district up to the global level."""
    locations_df = profiles_df.selectExpr(
        *keep_cols,
        "nullif(address.city, '') AS city",
        f"nullif(left(address.postcode, {_DISTRICT_PREFIX_LENGTH}), '') AS district",
    )
    areas_sql = "array(district || ':' || city, district, city, '')"
    exploded_df = locations_df.selectExpr(
        *keep_cols, f"posexplode({areas_sql}) AS (level, area)"
    )
    return exploded_df.filter("area IS NOT NULL")


def fit_office_model(training_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each area's most frequent `office` as `suggested_office`, with its `confidence`.

    Confidence is the office's share of the area's profiles, smoothed by adding one to the
    denominator, so an area with a single profile does not outrank a city with many.
    """
    counts_df = (
        _explode_areas(training_df, "office").groupBy("level", "area", "office").count()
    )
    top_offices_df = counts_df.groupBy("level", "area").agg(
        F.min_by("office", F.struct(-F.col("count"), "office")).alias(
            "suggested_office"
        ),
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )
    return workspace.save(top_offices_df, "office-model")


def suggest_office(
    profiles_df: DataFrame, model_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return `keep_cols` and the highest-confidence office for each unique `profile_id`."""
    candidates_df = lookup_join(
        _explode_areas(profiles_df, "profile_id", *keep_cols),
        model_df,
        ["level", "area"],
    )
    best_office = F.max_by("suggested_office", F.struct("confidence", -F.col("level")))
    return candidates_df.groupBy("profile_id", *keep_cols).agg(
        best_office.alias("suggested_office")
    )
