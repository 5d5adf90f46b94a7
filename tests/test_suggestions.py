"""Evaluate the age and office models on held-out profiles against simple baselines."""

from collections import Counter, defaultdict
from statistics import mean

import pytest

from rowsieve.jobs.suggestions import age_estimate_model, office_suggestion_model
from tests import awkward
from tests.support import to_multiset, records, read_table_rows


def train_test_split(data_dir, is_labelled):
    labelled = list(filter(is_labelled, read_table_rows(data_dir, "person_profiles")))
    return [row for row in labelled if row["profile_id"] % 5], [
        row for row in labelled if not row["profile_id"] % 5
    ]


def has_plausible_age(row):
    return row["age"] is not None and 16 <= row["age"] <= 100


def make_known_office_filter(data_dir):
    office_codes = {row["office"] for row in read_table_rows(data_dir, "offices")} - {
        ""
    }
    return lambda row: row["office"] in office_codes


def collect_predictions(predictions_df):
    return {
        row["profile_id"]: list(row.values())[-1] for row in records(predictions_df)
    }


def test_age_model_outperforms_hire_year_mean_baseline(spark, sample_data):
    train_rows, test_rows = train_test_split(sample_data, has_plausible_age)
    ages_by_year = defaultdict(list)
    for row in train_rows:
        for year in {None, row["hired_on"] and row["hired_on"].year}:
            ages_by_year[year].append(row["age"])
    baseline = [
        mean(
            ages_by_year[row["hired_on"] and row["hired_on"].year] or ages_by_year[None]
        )
        for row in test_rows
    ]
    predictions = collect_predictions(age_estimate_model(spark, sample_data))
    assert len(test_rows) >= 200
    assert mean(
        abs(predictions[row["profile_id"]] - row["age"]) for row in test_rows
    ) < mean(
        abs(baseline_age - row["age"]) for baseline_age, row in zip(baseline, test_rows)
    )


def test_office_model_outperforms_city_mode_baseline(spark, sample_data):
    def get_city(row):
        return row["address"] and row["address"]["city"]

    train_rows, test_rows = train_test_split(
        sample_data, make_known_office_filter(sample_data)
    )
    office_counts = defaultdict(Counter)
    for row in train_rows:
        for city in {None, get_city(row)}:
            office_counts[city][row["office"]] += 1
    mode_by_city = {
        city: min(counts, key=lambda office: (-counts[office], office))
        for city, counts in office_counts.items()
    }
    predictions = collect_predictions(office_suggestion_model(spark, sample_data))
    assert len(test_rows) >= 200
    assert sum(
        predictions[row["profile_id"]] == row["office"] for row in test_rows
    ) > sum(
        mode_by_city.get(get_city(row), mode_by_city[None]) == row["office"]
        for row in test_rows
    )


def test_every_target_row_gets_valid_prediction_regardless_of_features(
    spark, awkward_data
):
    profiles = read_table_rows(awkward_data, "person_profiles")
    cases = [
        (age_estimate_model, has_plausible_age, "age"),
        (office_suggestion_model, make_known_office_filter(awkward_data), "office"),
    ]
    for job, is_labelled, label in cases:
        train_rows, test_rows = train_test_split(awkward_data, is_labelled)
        predictions_df = job(spark, awkward_data)
        assert to_multiset(predictions_df.select("profile_id", "role")) == to_multiset(
            [(row["profile_id"], "held_out") for row in test_rows]
            + [
                (row["profile_id"], "missing")
                for row in profiles
                if row[label] in (None, "")
            ]
        )
        valid_values = (
            range(16, 101) if label == "age" else {row["office"] for row in train_rows}
        )
        assert all(
            value in valid_values
            for value in collect_predictions(predictions_df).values()
        )


@pytest.mark.parametrize("job", [age_estimate_model, office_suggestion_model])
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, awkward_data, tmp_path, job
):
    tables = awkward.tables()
    has_known_office = make_known_office_filter(awkward_data)
    for row in tables["person_profiles"]:
        if row["profile_id"] % 5 == 0:
            row["age"] = 77 if has_plausible_age(row) else row["age"]
            row["office"] = "UNUSED" if has_known_office(row) else row["office"]
    tables["person_profiles"].reverse()
    assert to_multiset(
        job(spark, awkward.write_tables(tmp_path, tables))
    ) == to_multiset(job(spark, awkward_data))


@pytest.mark.parametrize(
    ("job", "learnt"), [(age_estimate_model, 40), (office_suggestion_model, "A")]
)
def test_model_fits_single_row_and_predicts_null_without_training_data(
    spark, tmp_path, job, learnt
):
    for labelled_id, expected in ((1, learnt), (5, None)):
        profiles = [
            {"profile_id": 2},
            {"profile_id": labelled_id, "age": 40, "office": "A"},
        ]
        case_dir = tmp_path / str(labelled_id)
        case_dir.mkdir()
        data_dir = awkward.write_tables(
            case_dir, {"person_profiles": profiles, "offices": [{"office": "A"}]}
        )
        assert collect_predictions(job(spark, data_dir))[2] == expected
