from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowsieve import (
    BUILT_IN_RULES,
    ERROR_COLUMN,
    Rule,
    Verdict,
    WiringError,
    in_range,
    matches,
    not_after,
    not_blank,
    validate_fields,
)
from rowsieve.jobs import people
from rowsieve.operators.validate import ERROR_TYPE, expand_checks, explode_errors
from tests.support import to_multiset, physical_plan

NULL, EMPTY = "Field is null", "Field is empty"
CHECKS = [("office", "notNull"), ("office", "notEmpty"), ("age", "notNull")]
SCHEMA = "id bigint, age bigint, office string"
ROWS = [
    (1, 0, "A"),
    (2, -1, " "),
    (3, 20, "null"),
    (4, 20, ""),
    (4, 20, ""),
    (5, 20, None),
    (6, None, "Ñ"),
    (7, None, None),
]


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def test_rejects_only_nulls_and_empty_strings(table):
    accepted_df, _ = validate_fields(table, CHECKS)
    assert accepted_df.schema == table.schema
    assert to_multiset(accepted_df) == to_multiset(ROWS[:3])


def test_rejected_rows_have_one_error_entry_per_check_and_preserve_duplicates(table):
    _, rejected_df = validate_fields(table, CHECKS)
    null_office = ("office", "notNull", NULL)
    empty_office = ("office", "notEmpty", EMPTY)
    null_age = ("age", "notNull", NULL)
    assert rejected_df.schema[ERROR_COLUMN].dataType == ERROR_TYPE
    assert to_multiset(rejected_df.select("id", ERROR_COLUMN)) == to_multiset(
        [
            (4, [None, empty_office, None]),
            (4, [None, empty_office, None]),
            (5, [null_office, empty_office, None]),
            (6, [None, None, null_age]),
            (7, [null_office, empty_office, null_age]),
        ]
    )


def test_expand_checks_preserves_order_and_duplicates(table):
    checks = expand_checks(
        [
            {"field": "age", "validations": ["notNull", "notEmpty"]},
            {"field": "office", "validations": []},
            {"field": "age", "validations": ["notNull"]},
        ]
    )
    errors_df = explode_errors(
        validate_fields(table.filter("id = 6"), checks).rejected, "id"
    )
    assert to_multiset(errors_df) == to_multiset(
        [
            (6, 0, "age", "notNull", NULL),
            (6, 1, "age", "notEmpty", EMPTY),
            (6, 2, "age", "notNull", NULL),
        ]
    )


def test_not_empty_rejects_non_string_types_only_when_null(spark):
    df = spark.createDataFrame(
        [(1, 0, float("nan"), False, date(1970, 1, 1), [], {}, b""), (2, *[None] * 7)],
        "id int, a int, b double, c boolean, d date, e array<int>, f map<string,int>, g binary",
    )
    accepted_df, rejected_df = validate_fields(
        df, [(name, "notEmpty") for name in "abcdefg"]
    )
    assert (ids(accepted_df), ids(rejected_df)) == ([1], [2])


@pytest.mark.parametrize(
    ("field", "rejected_ids"),
    [
        ("address.city", [2, 3]),
        ("`address.city`", [1]),
        ("labels.team", [1, 3]),
        ("address", [3]),
    ],
)
def test_dot_notation_resolves_struct_fields_and_map_keys_unless_quoted(
    spark, field, rejected_ids
):
    df = spark.createDataFrame(
        [(1, ("Alba",), "", {}), (2, ("",), "x", {"team": "a"}), (3, None, "x", None)],
        "id int, address struct<city: string>, `address.city` string, labels map<string,string>",
    )
    assert ids(validate_fields(df, [(field, "notEmpty")]).rejected) == rejected_ids


@pytest.mark.parametrize(
    "field", ["ofice", "Office", "office.code", "", "age.", "`age"]
)
def test_unknown_field_raises(table, field):
    with pytest.raises(WiringError, match="unknown field"):
        validate_fields(table, [(field, "notNull")])


def test_unknown_rule_raises_unless_skipped(table):
    checks = [("age", "notnull"), ("office", "notNull")]
    with pytest.raises(WiringError, match="did you mean 'notNull'"):
        validate_fields(table, checks)
    rejected_df = validate_fields(table, checks, skip_unknown=True).rejected
    assert to_multiset(rejected_df.select("id", F.size(ERROR_COLUMN))) == to_multiset(
        [(5, 1), (7, 1)]
    )


def test_accepts_all_rows_when_there_are_no_checks(table):
    accepted_df, rejected_df = validate_fields(table, [])
    assert to_multiset(accepted_df) == to_multiset(ROWS)
    assert rejected_df.count() == 0
    assert rejected_df.schema[ERROR_COLUMN].dataType == ERROR_TYPE


def test_revalidating_rejected_rows_overwrites_error_column(table):
    first_df = validate_fields(table, CHECKS).rejected
    second_df = validate_fields(first_df, [("age", "notNull")]).rejected
    assert second_df.columns == first_df.columns
    assert to_multiset(second_df.select("id", F.size(ERROR_COLUMN))) == to_multiset(
        [(6, 1), (7, 1)]
    )


@pytest.mark.parametrize(
    ("rule", "field", "accepted_ids"),
    [
        (not_blank(), "code", [1, 2]),
        (matches("[A-Z]{2}|x"), "code", [1]),
        (in_range(1, 5), "low", [1, 2]),
        (not_after("high"), "low", [1]),
        (Rule("Field is odd", lambda value: value % 2 == 0), "low", [3]),
    ],
)
def test_custom_rules_either_accept_or_reject_each_row(
    spark, rule, field, accepted_ids
):
    df = spark.createDataFrame(
        [
            (1, "AB", 1, 1),
            (2, "AB\n", 5, None),
            (3, " \t\u00a0", 6, 5),
            (4, None, None, 9),
        ],
        "id int, code string, low int, high int",
    )
    accepted_df, rejected_df = validate_fields(
        df, [(field, "own")], BUILT_IN_RULES | {"own": rule}
    )
    assert ids(accepted_df) == accepted_ids
    assert to_multiset(rejected_df.select("id", ERROR_COLUMN)) == to_multiset(
        (id, [(field, "own", rule.message)])
        for id in range(1, 5)
        if id not in accepted_ids
    )


def test_many_checks_do_not_overflow_analyzer_stack(table):
    assert table.filter(Verdict(table.schema, CHECKS * 300).accepted).count() == 3


_ROWS = st.tuples(
    st.integers(0, 3),
    st.none() | st.integers(-1, 1),
    st.none() | st.text(" a", max_size=1),
)
_CHECKS = st.tuples(
    st.sampled_from(["age", "office"]), st.sampled_from(list(BUILT_IN_RULES))
)


@given(st.lists(_ROWS, min_size=20), st.lists(_CHECKS, min_size=1, max_size=5))
def test_union_of_accepted_and_rejected_rows_equals_input(spark, rows, checks):
    accepted_df, rejected_df = validate_fields(
        spark.createDataFrame(rows, SCHEMA), checks
    )
    assert to_multiset(accepted_df) + to_multiset(
        rejected_df.drop(ERROR_COLUMN)
    ) == to_multiset(rows)
    assert validate_fields(accepted_df, checks).rejected.count() == 0
    for row in rejected_df.collect():
        assert len(row[ERROR_COLUMN]) == len(checks)
        assert any(row[ERROR_COLUMN])


def test_both_filters_are_pushed_down_without_shuffles_or_python_udfs(
    spark, sample_data
):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    events_df = people.read(spark, sample_data, "person_events")
    accepted_plan, rejected_plan = map(
        physical_plan, validate_fields(events_df, people.PERSON_CHECKS)
    )
    assert (
        "PushedFilters: [IsNotNull(office), Not(EqualTo(office,)), IsNotNull(age)]"
        in accepted_plan
    )
    assert (
        "PushedFilters: [Or(Or(IsNull(office),EqualTo(office,)),IsNull(age))]"
        in rejected_plan
    )
    assert not any(
        keyword in accepted_plan + rejected_plan for keyword in ("Exchange", "Python")
    )
