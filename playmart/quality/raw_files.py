"""Audits of raw JSON lines (``file_key`` and ``line``) before they are loaded."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from playmart.functions.numbers import has_fraction
from playmart.functions.sql import literal, is_in
from playmart.functions.text import has_content
from playmart.operators.frames import create_small_df, aggregate_by, union_all
from playmart.sources.json_lines import parse_lines, parse_objects, raw_column_name
from playmart.sources.store import file_date_expr, prefix_date_expr
from playmart.warehouse.table import Table

LOSS_TYPES = ("missing", "emptied", "truncated", "rounded")
BASELINE_WINDOW_DAYS = 7

# Matches a JSON string and captures its content.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def count_staging_losses(
    lines: DataFrame, table: Table, paths: Sequence[str] | None = None
) -> DataFrame:
    """Count, per column, the valid records that silently lose data during staging.

    A value is ``missing`` (absent key or null), ``emptied`` (empty string in a numeric column),
    ``truncated`` (string longer than the column width) or ``rounded`` (fractional number).
    """
    predicates = []
    for name, dtype in table.types.items():
        is_numeric = dtype != "string"
        width = table.widths.get(name)
        predicates += [
            f"{raw_column_name(name)} IS NULL",
            f"{raw_column_name(name)} = ''" if is_numeric else None,
            f"octet_length({raw_column_name(name)}) > {width}" if width else None,
            has_fraction(raw_column_name(name)) if is_numeric else None,
        ]
    count_exprs = ", ".join(
        f"count_if({pred})" if pred else "0L" for pred in predicates
    )
    valid_df = parse_lines(lines, table, paths).filter("fault IS NULL")
    totals = valid_df.selectExpr(
        "count(*) AS records", f"array({count_exprs}) AS counts"
    )
    names = ", ".join(map(literal, table.columns))
    return totals.selectExpr(
        "*", f"posexplode(array({names})) AS (n, column_name)"
    ).selectExpr(
        "column_name",
        "records",
        *(
            f"counts[n * {len(LOSS_TYPES)} + {i}] AS {loss}"
            for i, loss in enumerate(LOSS_TYPES)
        ),
    )


def detect_schema_drift(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Report each top-level key and JSON type, whether ``paths`` maps it, and when it was seen.

    A file's lines have few distinct schemas, so schemas are counted before they are exploded.
    """
    schema_counts = aggregate_by(
        _infer_line_schemas(lines), ["file_key", "keys", "kinds"], records="count(*)"
    )
    json_type_expr = """
        CASE WHEN kind IS NULL OR kind = 'V' THEN 'null'
             WHEN kind IN ('S', 's') THEN 'string'
             WHEN kind IN ('O', '{') THEN 'object'
             WHEN kind IN ('A', '[') THEN 'array'
             WHEN kind IN ('t', 'f') THEN 'boolean'
             ELSE 'number' END"""
    struct_expr = f"struct(key AS json_key, {json_type_expr} AS json_type)"
    fields_expr = f"zip_with(keys, kinds, (key, kind) -> {struct_expr})"
    fields = schema_counts.selectExpr(
        "file_key", "records", f"inline(array_distinct({fields_expr}))"
    )
    counts_by_file = aggregate_by(
        fields, ["json_key", "json_type", "file_key"], records="sum(records)"
    )
    is_mapped = is_in(r"concat('$[\'', json_key, '\']')", paths)
    return aggregate_by(
        counts_by_file,
        ["json_key", "json_type", f"{is_mapped} AS mapped"],
        records="sum(records)",
        files="count(*)",
        first_ds=f"min({file_date_expr('file_key')})",
        last_ds=f"max({file_date_expr('file_key')})",
    )


def delivery_report(lines: DataFrame, prefixes: Mapping[dt.date, str]) -> DataFrame:
    """Classify each date's record volume as ``missing``, ``low``, ``high`` or ``ok``.

    Files are matched to dates by key prefix. The baseline, ``usual_records``, is the median over
    the preceding seven days, excluding days without files. Volume is low below two thirds of the
    baseline and high above 1.5 times the baseline.
    """
    counts_by_file = aggregate_by(
        lines, ["file_key"], records=f"count_if({has_content('line')})"
    )
    dated_counts = counts_by_file.selectExpr(
        f"{prefix_date_expr('file_key', prefixes)} AS ds", "records"
    )
    date_spine = create_small_df(
        lines.sparkSession, {"ds": "date"}, [(day,) for day in prefixes]
    )
    daily_counts = aggregate_by(
        union_all([dated_counts.filter("ds IS NOT NULL"), date_spine]),
        ["ds"],
        files="count(records)",
        records="coalesce(sum(records), 0)",
    )
    lagged_counts = daily_counts.selectExpr(
        "*", f"explode(sequence(0, {BASELINE_WINDOW_DAYS})) AS days_ago"
    )
    counts_with_baseline = aggregate_by(
        lagged_counts,
        ["date_add(ds, days_ago) AS ds"],
        files="max(files) FILTER (WHERE days_ago = 0)",
        records="max(records) FILTER (WHERE days_ago = 0)",
        usual_records="median(if(days_ago > 0 AND files > 0, records, NULL))",
    )
    status_expr = """
        CASE WHEN files = 0 THEN 'missing'
             WHEN 3 * records < 2 * usual_records THEN 'low'
             WHEN 2 * records > 3 * usual_records THEN 'high'
             ELSE 'ok' END AS status"""
    return counts_with_baseline.filter("files IS NOT NULL").selectExpr("*", status_expr)


def _infer_line_schemas(lines: DataFrame) -> DataFrame:
    """Return each line's ``keys`` and one-character type codes (``kinds``); null for non-objects.

    The code is normally the first letter of the value's variant type. Variant parsing rejects
    objects with duplicate keys, so failed lines are reparsed as text with the content of every
    string prefixed by ``s``. A value's first character then distinguishes ``"5"`` from ``5``.
    """
    variant_df = parse_objects(lines.select("file_key", "line"), "map<string, variant>")
    variant_df = variant_df.withColumnRenamed("record", "variants")
    fallback_expr = f"if(variants IS NULL, regexp_replace(line, r'{_STRING_PATTERN}', '\"s$1\"'), NULL)"
    parsed_df = parse_objects(variant_df, "map<string, string>", fallback_expr)
    type_code_expr = "left(replace(schema_of_variant(value), 'BOOLEAN', 't'), 1)"
    return parsed_df.selectExpr(
        "file_key",
        "coalesce(map_keys(variants), transform(map_keys(record), key -> substr(key, 2))) AS keys",
        f"""coalesce(transform(map_values(variants), value -> {type_code_expr}),
                     transform(map_values(record), value -> left(value, 1))) AS kinds""",
    )
