"""Common DataFrame helpers used throughout the package."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.functions.sql import quoted


def aggregate_by(
    rows: DataFrame, group_exprs: Iterable[str], /, **measures: str
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` using SQL expressions for the keys and named measures."""
    aggregates = [
        expr(f"{measure} AS {quoted(name)}") for name, measure in measures.items()
    ]
    return rows.groupBy(*map(expr, group_exprs)).agg(*aggregates)


def max_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of ``order_by`` values for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window so that hot keys benefit from map-side aggregation.
    """
    max_df = aggregate_by(rows, keys, greatest=f"max(struct({', '.join(order_by)}))")
    return max_df.selectExpr(*keys, "greatest.*")


def distinct_values(rows: DataFrame, partition: str) -> list:
    """Collect the sorted, distinct, non-null values of a low-cardinality partition column."""
    values = rows.selectExpr(partition).distinct().collect()
    return sorted(value for (value,) in values if value is not None)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and SQL types."""
    null_exprs = [
        f"cast(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_small_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of metadata rows, using Arrow to avoid starting a Python worker."""
    if not rows:
        return create_empty_df(spark, column_types)
    table = pa.table(dict(zip(column_types, map(list, zip(*rows)))))
    cast_exprs = [
        f"cast({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in column_types.items()
    ]
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(table, schema).selectExpr(*cast_exprs)


def evaluate_once(rows: DataFrame, struct_expr: str, keep: Iterable[str]) -> DataFrame:
    """Select the ``keep`` columns and the fields of an expensive struct expression.

    Catalyst inlines a projected expression into every downstream filter that references it.
    Generator output is never inlined, so the expression is evaluated once per row.
    """
    return rows.selectExpr(*map(quoted, keep), f"inline_outer(array({struct_expr}))")
