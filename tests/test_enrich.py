from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rowsieve import BUILT_IN_FUNCTIONS, WiringError, add_fields
from rowsieve.jobs.validation import add_fields_stamp
from tests.support import to_multiset, records, read_table_rows, utc

NOON = utc(2024, 5, 1, 12)


def current_timestamp_fields(*names):
    return [{"name": name, "function": "current_timestamp"} for name in names]


def test_fields_are_added_or_replaced_in_place(spark):
    df = spark.createDataFrame([("stale", 1)], "dt string, id int")
    enriched_df = add_fields(
        df, current_timestamp_fields("checked.at", "DT", "dt"), NOON
    )
    assert records(enriched_df) == [{"dt": NOON, "id": 1, "checked.at": NOON}]
    assert enriched_df.columns == ["dt", "id", "checked.at"]


def test_timestamp_is_stable_across_actions(spark):
    enriched_df = add_fields(spark.range(3), current_timestamp_fields("dt"))
    assert to_multiset(enriched_df.select("dt")) == to_multiset(
        enriched_df.filter("id >= 0").select("dt")
    )


def test_unknown_function_raises_unless_skipped(spark):
    fields = [{"name": "day", "function": "today"}]
    with pytest.raises(WiringError, match="unknown function 'today'"):
        add_fields(spark.range(1), fields)
    assert add_fields(spark.range(1), fields, skip_unknown=True).columns == ["id"]


def test_supports_custom_functions(spark):
    functions = BUILT_IN_FUNCTIONS | {"today": lambda run_time: F.lit(run_time.date())}
    enriched_df = add_fields(
        spark.range(1), [{"name": "day", "function": "today"}], NOON, functions
    )
    assert enriched_df.first().day == NOON.date()


def test_accepted_profiles_share_one_current_timestamp(spark, awkward_data):
    start_time = datetime.now(UTC)
    enriched_rows = records(add_fields_stamp(spark, awkward_data))
    (timestamp,) = {row[name] for row in enriched_rows for name in ("dt", "checked_at")}
    assert start_time <= timestamp <= datetime.now(UTC)
    assert to_multiset(list(row.values())[:4] for row in enriched_rows) == to_multiset(
        list(row.values())[:4]
        for row in read_table_rows(awkward_data, "person_profiles")
        if row["office"] and row["age"] is not None
    )
