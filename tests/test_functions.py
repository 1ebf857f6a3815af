"""Tests for scalar SQL expressions, checked against Python on boundary values."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest

from playmart.functions import numbers, sql, text, times
from playmart.operators.frames import create_small_df
from playmart.star.facts import SONGPLAY_ID


@pytest.fixture
def evaluate(awkward_spark):
    def evaluate_expression(
        expression: str, values: list, data_type: str = "string"
    ) -> list:
        df = create_small_df(
            awkward_spark, {"x": data_type}, [(value,) for value in values]
        )
        return [result for (result,) in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_truncate_to_bytes_respects_character_boundaries(evaluate):
    texts = [
        "a" * pad + char * 100 for pad in range(252, 258) for char in "aé€\U0001f3b5"
    ]
    expected = [value.encode()[:256].decode(errors="ignore") for value in texts]
    assert evaluate(text.truncate_to_bytes("x", 256), [*texts, "", None]) == [
        *expected,
        "",
        None,
    ]


def test_normalize_name_lowercases_unicode_and_trims_only_spaces(evaluate):
    assert evaluate(text.normalize_name("x"), ["  ÉМИ ", "\tA\xa0"]) == [
        "éми",
        "\ta\xa0",
    ]


def test_numbers_round_half_away_from_zero(evaluate):
    cases = {
        "218.5": 219,
        "-218.5": -219,
        "218.49": 218,
        "1.540919166796E12": 1540919166796,
    }
    cases |= {"0.49999999999999999999": 0, "5e-1": 1, "9223372036854775807": 2**63 - 1}
    cases |= {
        "1e-10000": 0,
        "0e50": 0,
        "-0.00E+" + "9" * 30: 0,
        "5e-" + "9" * 400: 0,
        "0.5e1": 5,
    }
    cases |= {
        "0." + "0" * 199 + "25e201": 25,
        "15" + "0" * 200 + "e-201": 2,
        "1e0000002": 100,
    }
    assert evaluate(numbers.parse_json_number("x", "bigint"), list(cases)) == list(
        cases.values()
    )


def test_invalid_or_out_of_range_numbers_parse_to_null(evaluate):
    values = [
        "",
        "x",
        " 1",
        "1\n",
        "1,000",
        "NaN",
        "0x1",
        "1e99999999",
        "2147483647.5",
        "1d",
    ]
    assert evaluate(numbers.parse_json_number("x", "int"), values) == [None] * len(
        values
    )


def test_has_fraction_matches_exact_arithmetic(evaluate):
    values = [
        "12",
        "12.0",
        "1.2E1",
        "1.25E1",
        "120e-1",
        "125e-1",
        "-0.0",
        "0e-5",
        "-3.5",
        "1e-400",
    ]
    values += [
        "12.00000000000000000001",
        "900719925474099.1",
        "9007199254740993.0",
        "1e+5",
    ]
    expected = [Fraction(Decimal(value)).denominator != 1 for value in values]
    assert evaluate(numbers.has_fraction("x"), values) == expected


def test_greatest_common_divisor(evaluate):
    consecutive_fibonacci = [4660046610375530309, 7540113804746346429]
    arrays = [[7], [4, 6], [6, 10, 15], [12, 18, 600], consecutive_fibonacci]
    actual = evaluate(numbers.greatest_common_divisor("x"), arrays, "array<bigint>")
    assert actual == [math.gcd(*values) for values in arrays]


def test_timestamps_truncate_toward_zero_and_dates_round_down(evaluate):
    epoch = dt.datetime(1970, 1, 1)
    assert evaluate(
        times.millis_to_timestamp("x"), [-1, 999, 2**63 - 1], "bigint"
    ) == [epoch, epoch, None]
    assert evaluate(times.utc_date("x"), [-1, 0], "bigint") == [
        dt.date(1969, 12, 31),
        epoch.date(),
    ]
    assert evaluate(times.utc_hour("x"), [-1, 0], "bigint") == [23, 0]


def test_calendar_parts_use_iso_week_numbers(evaluate):
    parts_expr = f"struct({', '.join(times.calendar_parts('x').values())})"
    actual = evaluate(
        parts_expr, ["2018-12-31 23:59:59", "2018-11-04 00:00:00"], "timestamp_ntz"
    )
    assert actual == [(23, 31, 1, "12", 2018, "1"), (0, 4, 44, "11", 2018, "0")]


def test_songplay_id_hashes_session_id_and_start_time(awkward_spark):
    schema = {"sessionid": "bigint", "ts": "bigint"}
    plays_df = create_small_df(
        awkward_spark, schema, [(139, 1541106106796), (None, 0), (1, None)]
    )
    keys = [key for (key,) in plays_df.selectExpr(SONGPLAY_ID).collect()]
    assert keys == ["e30eb65b5ce5534fed9764a7996916ec", None, None]


@pytest.mark.parametrize(
    "value", ["it's \\n", "${env:HOME}", 0.1, -3, True, dt.date(2018, 1, 2)]
)
def test_sql_literals_round_trip(evaluate, value):
    assert evaluate(sql.literal(value), [""]) == [value]
