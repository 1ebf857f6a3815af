"""Tests for the pass and fail cases of each data quality rule, and for failure reporting."""

import pytest

from playmart.errors import QualityCheckError
from playmart.operators.frames import create_small_df
from playmart.quality.gate import gate_report, require_passed
from playmart.quality.raw_files import delivery_report
from playmart.quality.rules import Expectations, accepted_values
from playmart.quality.sql_checks import require_all_zero, run_sql_checks
from playmart.star import dimensions
from tests.support import to_multiset, november


@pytest.fixture
def star(spark):
    def create_df(column_types: dict, *rows):
        return create_small_df(
            spark, column_types, rows if len(column_types) > 1 else list(zip(rows))
        )

    start_times = [
        "2018-10-28",
        "2018-10-29",
        "2018-12-31 23:59:59",
        "2019-01-01",
        None,
    ]
    plays = create_df({"start_time": "timestamp_ntz"}, *start_times)
    user_rows = [("gold", "X"), ("gold", "F"), ("free", "X"), ("gold", None)]
    return {
        "songplays": plays,
        "time": dimensions.time(plays),
        "artists": create_df({"name": "string"}, None, "", "Ann"),
        "songs": create_df({"duration": "int"}, 0, 1, 3000, 3001, None),
        "users": create_df({"level": "string", "gender": "string"}, *user_rows),
    }


def test_error_lists_each_failed_check_with_violation_count(star):
    with pytest.raises(QualityCheckError) as exc_info:
        require_passed(gate_report(star, Expectations().star_rules()))
    expected_counts = {"artists": 1, "songplays": 1, "songs": 2, "time": 2, "users": 1}
    assert exc_info.value.failures == [
        f"{t}.rule: {n} violating rows" for t, n in expected_counts.items()
    ]


def test_rows_pass_with_relaxed_expectations(star):
    relaxed_expectations = Expectations(
        year=2019, first_week=1, min_duration=0, max_duration=3001, genders=("X", "F")
    )
    star["songplays"] = star["songplays"].filter("year(start_time) = 2019")
    star["artists"] = star["artists"].dropna()
    require_passed(gate_report(star, relaxed_expectations.star_rules()))


def test_report_supports_multiple_rules_per_table_and_fails_empty_tables(star):
    allowed_values = {"level": ["free"], "gender": ["F"]}
    rules = {
        "users": {
            mode: accepted_values(allowed_values, mode) for mode in ("all", "any")
        }
    }
    report = gate_report(
        {"users": star["users"], "songs": star["songs"].limit(0)}, rules
    )
    assert to_multiset(report) == to_multiset(
        [
            ("users", "has_rows", 4, True),
            ("users", "all", 1, False),
            ("users", "any", 4, False),
            ("songs", "has_rows", 0, False),
        ]
    )


def test_sql_checks_pass_only_on_zero(spark):
    checks = {
        "zero": "SELECT 0 AS n, 9 AS n",
        "two": "SELECT id FROM range(3) ORDER BY id DESC",
        "fraction": "SELECT 0.4",
        "null": "SELECT NULL",
        "nothing": "SELECT 0 WHERE false",
    }
    with pytest.raises(QualityCheckError) as exc_info:
        require_all_zero(run_sql_checks(spark, checks))
    expected = [
        "fraction: nonzero (0)",
        "nothing: no_rows",
        "null: null_cell",
        "two: nonzero (2)",
    ]
    assert exc_info.value.failures == expected
    require_all_zero(run_sql_checks(spark, {"zero": checks["zero"]}))


def test_sql_error_is_reported_without_masking_other_checks(spark):
    checks = {
        "absent": "SELECT count(*) FROM nowhere",
        "raises": "SELECT 1 / 0",
        "one": "SELECT 1",
    }
    outcomes = {
        row.check_name: row.outcome for row in run_sql_checks(spark, checks).collect()
    }
    assert "nowhere" in outcomes["absent"] and "DIVIDE_BY_ZERO" in outcomes["raises"]
    assert outcomes["one"] == "nonzero"


def test_delivery_volume_bounds_are_inclusive(spark):
    line_counts = {1: 6, 2: 4, 4: 8, 5: 9, 6: 4, 14: 1}
    lines = [
        (f"{day}/events", "{}")
        for day, count in line_counts.items()
        for _ in range(count)
    ]
    lines_df = create_small_df(spark, {"file_key": "string", "line": "string"}, lines)
    report = delivery_report(
        lines_df, {november(day): f"{day}/" for day in range(1, 15)}
    )
    statuses = {row.ds.day: row.status for row in report.collect()}
    expected = {1: "ok", 2: "ok", 4: "high", 5: "ok", 6: "low", 14: "ok"}
    assert statuses == dict.fromkeys(range(1, 15), "missing") | expected
