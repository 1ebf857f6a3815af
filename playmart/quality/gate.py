"""The quality gate: every table must be non-empty, and no row may violate a rule."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from playmart.errors import QualityCheckError
from playmart.functions.sql import literal, quoted
from playmart.operators.frames import aggregate_by, union_all
from playmart.quality.rules import RulesByTable
from playmart.warehouse.export import format_as_text

HAS_ROWS = "has_rows"


def compute_check_counts(
    table: str,
    df: DataFrame,
    rules: RulesByTable,
    group_cols: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Return ``table_name``, ``check_name`` and the ``observed`` count per check, in a single pass.

    Each row counts as ``weight`` rows, so ``df`` may be an aggregate of the table being checked.
    """
    predicates = {HAS_ROWS: "true"} | {
        n: rule.violated for n, rule in rules.get(table, {}).items()
    }
    count_exprs = {
        name: f"coalesce(sum(if({pred}, {weight}, 0)), 0)"
        for name, pred in predicates.items()
    }
    stack_args = ", ".join(f"{literal(name)}, {quoted(name)}" for name in count_exprs)
    return aggregate_by(df, group_cols, **count_exprs).selectExpr(
        *group_cols,
        f"{literal(table)} AS table_name",
        f"stack({len(count_exprs)}, {stack_args}) AS (check_name, observed)",
    )


def gate_report(tables: Mapping[str, DataFrame], rules: RulesByTable) -> DataFrame:
    """Report every check on every table with a ``passed`` flag, without stopping at a failure."""
    check_counts = union_all(
        compute_check_counts(name, df, rules) for name, df in tables.items()
    )
    passed_expr = f"if(check_name = '{HAS_ROWS}', observed > 0, observed = 0) AS passed"
    return check_counts.selectExpr("*", passed_expr)


def failed_checks(check_counts: Iterable[tuple[str, str, int]]) -> list[str]:
    """Return a failure message for each failing (table, check, count) tuple."""
    failures = []
    for table, check, count in sorted(check_counts):
        if check == HAS_ROWS and count == 0:
            failures.append(f"{table}.{check}: 0 rows")
        elif check != HAS_ROWS and count > 0:
            failures.append(f"{table}.{check}: {count} violating rows")
    return failures


def require_passed(report: DataFrame) -> None:
    """Raise ``QualityCheckError`` if any check failed, listing each failure and its count."""
    if failures := failed_checks(
        report.select("table_name", "check_name", "observed").collect()
    ):
        raise QualityCheckError(failures)


def find_violating_rows(
    tables: Mapping[str, DataFrame], rules: RulesByTable
) -> DataFrame:
    """Return each rule violation with its ``row_id`` (the row's first column) and ``bad_value``."""
    return union_all(
        df.filter(rule.violated).selectExpr(
            f"{literal(table)} AS table_name",
            f"{format_as_text(*df.dtypes[0])} AS row_id",
            f"{rule.evidence} AS bad_value",
        )
        for table, df in tables.items()
        for rule in rules.get(table, {}).values()
    )
