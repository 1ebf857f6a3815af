"""Validated loads: rows are checked against a table's constraints before it is modified."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from playmart.errors import LoadRejectedError
from playmart.functions.sql import literal, quoted
from playmart.operators.frames import union_all
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


def load(
    warehouse: Warehouse,
    table: Table,
    source: DataFrame | str,
    columns: str | Sequence[str] | None = None,
    *,
    append: bool = False,
    set_aside: bool = False,
) -> None:
    """Load a DataFrame or the result of a Spark SQL query into a fact or dimension table.

    Source columns are mapped by position to ``columns`` (a list or comma-separated string;
    by default all table columns) and cast to the target types. Unlisted columns are null. Existing
    rows are overwritten unless ``append`` is set.

    The source is materialized once in scratch space and validated there, so it may read the table
    it replaces, and ``LoadRejectedError`` leaves the table unchanged. With ``set_aside``, invalid
    rows are quarantined in ``get_rejects_table(table)`` instead of failing the load.
    """
    df = warehouse.spark.sql(source) if isinstance(source, str) else source
    conformed_df = _conform_to_schema(
        table, df, _resolve_columns(table, columns, len(df.columns))
    )
    with Scratch(warehouse.spark) as scratch:
        conformed_df = scratch.keep(conformed_df)
        write = warehouse.append if append else warehouse.replace
        if set_aside:
            write(
                get_rejects_table(table), conformed_df.filter("load_fault IS NOT NULL")
            )
        else:
            _raise_on_load_errors(conformed_df)
        write(table, conformed_df.filter("load_fault IS NULL"))


def get_rejects_table(table: Table) -> Table:
    """Return the quarantine table for rejected rows, with the reason in ``load_fault``."""
    return Table(f"{table.name}_rejects", {**table.types, "load_fault": "string"})


def missing_required_predicate(table: Table) -> str:
    """Return a SQL predicate that matches rows with a null in any required column."""
    return " OR ".join(f"{quoted(name)} IS NULL" for name in table.required) or "false"


def require_complete(offers: Iterable[tuple[Table, DataFrame]]) -> None:
    """Raise ``LoadRejectedError`` if any DataFrame has a null in a required column of its table.

    Intended for rows built from the staging tables, whose types and widths are already valid.
    Catalyst pushes the predicate below the upstream joins and aggregations, so on clean input
    the check costs only a narrow scan and no data is written twice.
    """
    _raise_on_load_errors(
        union_all(
            df.filter(missing_required_predicate(table)).selectExpr(
                _first_error_expr(_build_null_checks(table))
            )
            for table, df in offers
        )
    )


def _resolve_columns(
    table: Table, columns: str | Sequence[str] | None, num_source_columns: int
) -> list[str]:
    if isinstance(columns, str):
        columns = [name.strip() for name in columns.split(",")]
    names = list(table.columns if columns is None else columns)
    if unknown := [name for name in names if name not in table.columns]:
        raise LoadRejectedError(
            f"{table.name} has no column {', '.join(map(repr, unknown))}"
        )
    if len(set(names)) < len(names):
        raise LoadRejectedError(
            f"the column list for {table.name} names a column twice"
        )
    if len(names) != num_source_columns:
        raise LoadRejectedError(
            f"{len(names)} columns of {table.name} are listed, {num_source_columns} supplied"
        )
    return names


def _conform_to_schema(
    table: Table, df: DataFrame, target_columns: Sequence[str]
) -> DataFrame:
    """Cast ``df`` to the table schema and add ``load_fault``: each row's first error, or null."""
    source_aliases = {
        name: f"given_{position}" for position, name in enumerate(target_columns)
    }
    source_types = dict(zip(target_columns, (data_type for _, data_type in df.dtypes)))
    cast_exprs = [
        f"{_cast_expr(source_aliases.get(name, 'NULL'), source_types.get(name, ''), data_type)} AS {quoted(name)}"
        for name, data_type in table.types.items()
    ]
    checks = {
        f"{source} IS NOT NULL AND {quoted(name)} IS NULL": (
            f"{table.name}.{name} gets a value that is no {table.types[name]}"
        )
        for name, source in source_aliases.items()
    }
    checks |= _build_null_checks(table)
    checks |= {
        f"octet_length({quoted(name)}) > {width}": f"{table.name}.{name} exceeds {width} bytes"
        for name, width in table.widths.items()
    }
    typed_df = df.toDF(*source_aliases.values()).selectExpr("*", *cast_exprs)
    return typed_df.selectExpr(*map(quoted, table.columns), _first_error_expr(checks))


def _cast_expr(value: str, from_type: str, to_type: str) -> str:
    """Return a cast to ``to_type`` that is null on failure. Integer casts round, as in staging."""
    if to_type in _INTEGRAL_TYPES and from_type.startswith(_FRACTIONAL_TYPES):
        value = f"round({value})"
    return f"try_cast({value} AS {to_type})"


def _build_null_checks(table: Table) -> dict[str, str]:
    return {
        f"{quoted(name)} IS NULL": f"{table.name}.{name} is null"
        for name in table.required
    }


def _first_error_expr(checks: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN {literal(message)}"
        for condition, message in checks.items()
    )
    return (
        f"CASE {cases} END AS load_fault"
        if cases
        else "cast(NULL AS string) AS load_fault"
    )


def _raise_on_load_errors(df: DataFrame) -> None:
    error_counts = (
        df.filter("load_fault IS NOT NULL").groupBy("load_fault").count().collect()
    )
    if error_counts:
        raise LoadRejectedError(
            "; ".join(
                f"{error} in {count} rows" for error, count in sorted(error_counts)
            )
        )
