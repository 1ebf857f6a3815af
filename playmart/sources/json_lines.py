"""Strict parsing of JSON Lines against a table schema.

Spark's JSON reader is permissive in ways that silently lose data: it keeps the first of two
objects on a line, accepts single quotes, and turns a quoted number into null. This module parses
each line once, into strings, and casts explicitly, so each line yields either a typed row or an
error code.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.errors import LoadRejectedError
from playmart.functions.numbers import parse_json_number
from playmart.functions.sql import literal, quoted
from playmart.functions.text import truncate_to_bytes, has_content
from playmart.operators.frames import evaluate_once
from playmart.sources.mapping import paths_by_name, split_paths
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.table import Table

NOT_ONE_OBJECT = "not_one_object"
BAD_NUMBER = "bad_number"

_SENTINEL_KEY = "edge of line 5f0c9e1b"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'malformed')"
)

# The parser reads fractional numbers as doubles, which reformats them. Where the original text
# matters, they are prefixed with a marker and quoted, then restored after parsing.
_NUMBER_MARKER = "number 5f0c9e1b "
_REFORMATTED_NUMBER_PATTERN = r"[:,\[](?=\s*+(?:-?[0-9]++[.eE]|-0))"
_EXCEEDS_DOUBLE_PATTERN = r"\s*+-?(?:[0-9.]{16}|[0-9.]++[eE][+-]?[0-9]{3})"
_NEXT_REFORMATTED_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
)


def parse_objects(
    lines: DataFrame, record_type: str, json_expr: str = "line"
) -> DataFrame:
    """Add a ``record`` column that is null unless the line is exactly one JSON object.

    ``record_type`` is a map type, or a struct type from ``text_record_type``. The line is parsed
    as an array element between two sentinels. Extra content or malformed JSON is detected because
    the sentinels are then no longer the first and last of three elements.
    """
    sentinel = f'{{"{_SENTINEL_KEY}":1}}'
    wrapped = f"concat({literal('{"items":[' + sentinel + ',')}, {json_expr}, {literal(f',{sentinel}]}}')})"
    schema = literal(f"items array<{record_type}>, malformed string")
    parse_expr = f"from_json({wrapped}, {schema}, {_STRICT_OPTIONS})"
    parsed = evaluate_once(lines, parse_expr, keep=lines.columns)
    sentinel_checks = [
        f"get(items, {i})[{literal(_SENTINEL_KEY)}] IS NOT NULL" for i in (0, 2)
    ]
    is_valid = " AND ".join(["malformed IS NULL", "size(items) = 3", *sentinel_checks])
    record_expr = f"if({is_valid}, get(items, 1), NULL) AS record"
    return parsed.selectExpr(*map(quoted, lines.columns), record_expr)


def text_record_type(keys: Sequence[str]) -> str:
    """Return a struct type with a string field for each of ``keys`` and for the sentinel."""
    return f"struct<{', '.join(f'{quoted(key)}: string' for key in [*keys, _SENTINEL_KEY])}>"


def raw_column_name(column: str) -> str:
    """Return the quoted name of the column in which ``parse_lines`` stores the raw value."""
    return quoted(f"raw_{column}")


def parse_lines(
    lines: DataFrame, table: Table, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse the ``line`` column into rows of ``table``. Supports streaming DataFrames.

    ``paths`` map to columns by position; without them, keys match column names. Matching is
    case-sensitive, and a missing key yields null. Strings are truncated to the column width.
    Numeric columns accept numbers or numeric strings; an empty string yields null and fractions
    are rounded.

    Blank lines are dropped. The output has the input columns, the table's columns, their raw
    values (see ``raw_column_name``), ``fault`` (null for a valid line) and ``fault_column``.
    """
    raw_values = _extract_raw_values(
        lines, table, paths_by_name(table) if paths is None else paths
    )
    cast_columns = [
        name for name, data_type in table.types.items() if data_type != "string"
    ]
    exprs = {name: raw_column_name(name) for name in table.columns}
    exprs |= {
        name: truncate_to_bytes(raw_column_name(name), width)
        for name, width in table.widths.items()
    }
    exprs |= {
        name: _cast_expr(raw_column_name(name), table.types[name])
        for name in cast_columns
    }
    typed = raw_values.selectExpr(
        "*", *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )

    cast_checks = [
        f"if({quoted(name)} IS NULL AND {raw_column_name(name)} != '', {literal(name)}, NULL)"
        for name in cast_columns
    ]
    error_column_expr = (
        f"coalesce({', '.join([*cast_checks, 'cast(NULL AS string)'])}) AS fault_column"
    )
    error_code_expr = (
        f"CASE WHEN NOT is_object THEN '{NOT_ONE_OBJECT}'"
        f" WHEN fault_column IS NOT NULL THEN '{BAD_NUMBER}' END AS fault"
    )
    return typed.selectExpr("*", error_column_expr).selectExpr(
        "* EXCEPT (is_object)", error_code_expr
    )


def keep_parsed(
    lines: DataFrame, table: Table, paths: Sequence[str] | None, scratch: Scratch
) -> DataFrame:
    """Materialize the parsed lines in scratch storage. Only invalid rows retain ``line``."""
    source_columns = [name for name in lines.columns if name != "line"]
    return scratch.keep(
        parse_lines(lines, table, paths).selectExpr(
            *map(quoted, [*source_columns, *table.columns, "fault", "fault_column"]),
            "if(fault IS NOT NULL, line, NULL) AS line",
        )
    )


def parse_lines_strict(
    lines: DataFrame, table: Table, paths: Sequence[str] | None, scratch: Scratch
) -> DataFrame:
    """Return ``table`` rows with ``file_key``, raising ``LoadRejectedError`` on any bad line."""
    parsed = keep_parsed(lines, table, paths, scratch)
    raise_on_bad_lines(parsed, table)
    return parsed.drop("fault", "fault_column", "line")


def raise_on_bad_lines(parsed: DataFrame, table: Table) -> None:
    """Raise ``LoadRejectedError``, with a count and an example, if any line failed to parse."""
    error_count, example = parsed.selectExpr(
        "count(fault)", f"min({parse_error_expr()})"
    ).first()
    if error_count:
        raise LoadRejectedError(
            f"{table.name}: {error_count} bad lines, such as {example}"
        ) from None


def parse_error_expr() -> str:
    """Return a SQL expression for a line's parse error and its location; null for a valid line."""
    return "concat(fault, coalesce(' for ' || fault_column, ''), ' in ', file_key)"


def _cast_expr(expr: str, data_type: str) -> str:
    if data_type.endswith("int") or data_type.startswith("decimal"):
        return parse_json_number(expr, data_type)
    return f"try_cast({expr} AS {data_type})"


def _extract_raw_values(
    lines: DataFrame, table: Table, paths: Sequence[str]
) -> DataFrame:
    column_paths = split_paths(table, paths)
    keys = list(dict.fromkeys(key for key, _ in column_paths.values()))
    # Spark resolves struct fields case-insensitively, but map keys are case-sensitive.
    has_case_collision = len({key.lower() for key in keys}) < len(keys)
    record_type = (
        "map<string, string>" if has_case_collision else text_record_type(keys)
    )
    # The common case, a short decimal directly after a numeric column's key, needs no quoting.
    string_keys = {
        key for name, (key, _) in column_paths.items() if table.types[name] == "string"
    }
    numeric_key_pattern = (
        "|".join(re.escape(key) for key in keys if key not in string_keys) or "(?!)"
    )
    lossy_pattern = f'{_REFORMATTED_NUMBER_PATTERN}(?:(?<!"(?:{numeric_key_pattern})":)|{_EXCEEDS_DOUBLE_PATTERN})'
    marked_line = (
        f"if(line RLIKE {literal(lossy_pattern)},"
        f" regexp_replace(line, r'{_NEXT_REFORMATTED_NUMBER_PATTERN}', '$1\"{_NUMBER_MARKER}$2\"'), line)"
    )
    raw_exprs = []
    for column, (key, subpath) in column_paths.items():
        expr = f"record[{literal(key)}]"
        if subpath:
            expr = f"try_variant_get(try_parse_json({expr}), {literal('$' + subpath)}, 'string')"
        unmarked = f"""regexp_replace({expr}, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
        raw_exprs.append(
            f"if(contains({expr}, '{_NUMBER_MARKER}'), {unmarked}, {expr}) AS {raw_column_name(column)}"
        )
    return parse_objects(
        lines.filter(has_content("line")), record_type, marked_line
    ).selectExpr(
        *map(quoted, lines.columns), "record IS NOT NULL AS is_object", *raw_exprs
    )
