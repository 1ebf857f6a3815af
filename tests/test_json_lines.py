"""Tests for strict JSON Lines parsing. Inputs are synthetic, and many are deliberately malformed."""

import pytest

from playmart.errors import LoadRejectedError
from playmart.operators.frames import create_small_df
from playmart.sources.json_lines import BAD_NUMBER, NOT_ONE_OBJECT, parse_lines
from playmart.warehouse.table import Table

RECORDS = Table("records", {"name": "varchar(4)", "small": "int", "big": "bigint"})


@pytest.fixture
def parse(spark):
    def parse_and_collect(
        lines: list[str], paths: list[str] | None = None
    ) -> list[tuple]:
        lines_df = create_small_df(
            spark, {"n": "int", "line": "string"}, list(enumerate(lines))
        )
        columns = ["n", *RECORDS.columns, "fault", "fault_column"]
        parsed_df = parse_lines(lines_df, RECORDS, paths).select(columns)
        return [tuple(row)[1:] for row in sorted(parsed_df.collect())]

    return parse_and_collect


def test_casts_values_to_declared_types(parse):
    cases = {
        '{"name": "abcdef", "small": "39", "big": 1.5e3}': ("abcd", 39, 1500),
        '{"name": "", "small": "", "big": null}': ("", None, None),
        ' {"Name": "x", "other": {"name": "y"}, "small": -12.5}\t': (None, -13, None),
        '{"name": "\\u00e9\\u00e9\\u00e9", "small": 1, "small": 2}': ("éé", 2, None),
        "{}": (None, None, None),
    }
    assert parse(["", " \t", *cases]) == [(*row, None, None) for row in cases.values()]


def test_preserves_digits_beyond_double_precision(parse):
    lines = [
        '{"name": "1\\"2,", "big": 9.007199254740993E15, "small": 0.49999999999999999999}',
        '{"list": [1, -2.5e3], "big": 9223372036854775806.5}',
        '{"big": 9223372036854775807}',
    ]
    assert [row[:4] for row in parse(lines)] == [
        ('1"2,', 0, 2**53 + 1, None),
        (None, None, 2**63 - 1, None),
        (None, None, 2**63 - 1, None),
    ]


def test_preserves_number_formatting_in_string_columns(spark):
    table = Table("texts", {"name": "string", "big": "bigint"})
    literals = [
        "12345678.90",
        "1.50",
        "1E2",
        "-0",
        "-0.0",
        "7",
        '[1.50,{"a":2e0,"b":"3.0"},4]',
    ]
    lines = [(text, f'{{"big": 2.50, "n\\u0061me" : {text}}}') for text in literals]
    parsed_df = parse_lines(
        create_small_df(spark, {"text": "string", "line": "string"}, lines), table
    )
    assert [(row.name, row.big) for row in parsed_df.collect()] == [
        (text, 3) for text in literals
    ]


def test_accepts_extreme_exponents_that_round_to_zero(parse):
    assert parse(['{"small": 1e-10000, "big": "0e50"}']) == [(None, 0, 0, None, None)]


def test_requires_exactly_one_json_object_per_line(parse):
    lines = [
        '{"name": "a',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        "[{}]",
        "null",
        "5",
        '""',
        "words",
    ]
    lines += ["{'name': 'a'}", '{"big": NaN}', '{"big": 01}', '{"big": 1,}']
    lines += ['{"name": "a\\q,"big": 1}', '{"name":"a"}],"items":[{"name":"b"}']
    lines += [
        '{1: 2, "big": 1.00000000000000000001}',
        '{"big": 01.00000000000000000001}',
        "\xa0",
    ]
    assert parse(lines) == [(None, None, None, NOT_ONE_OBJECT, None)] * len(lines)


def test_reports_first_invalid_numeric_column_in_schema_order(parse):
    cases = {
        '{"big": "noon", "small": "first"}': "small",
        '{"small": 2147483648}': "small",
        '{"big": 1e30}': "big",
        '{"big": 1e400}': "big",
        '{"big": true}': "big",
        '{"big": [1]}': "big",
        '{"big": " "}': "big",
    }
    assert [row[3:] for row in parse(list(cases))] == [
        (BAD_NUMBER, c) for c in cases.values()
    ]


def test_json_paths_support_nesting_and_are_case_sensitive(parse):
    line = '{"user": {"names": ["Al", "Bo"]}, "id": 1, "ID": 2}'
    assert parse([line], ["$.user['names'][1]", "$.id", '$["ID"]']) == [
        ("Bo", 1, 2, None, None)
    ]


@pytest.mark.parametrize(
    "paths", [["$.a"], ["$.a", "$.b", "c"], ["$.a", "$.b", "$.*"], ["$"] * 3]
)
def test_rejects_invalid_json_path_mapping(parse, paths):
    with pytest.raises(LoadRejectedError):
        parse(["{}"], paths)
