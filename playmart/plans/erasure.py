"""Erase listeners' records from every stored table that contains them."""

from functools import partial

from pyspark.sql import DataFrame

from playmart.functions.sql import literal
from playmart.operators.frames import (
    distinct_values,
    create_small_df,
    aggregate_by,
    union_all,
)
from playmart.operators.skew import spread_join
from playmart.session import run_concurrently
from playmart.star.summaries import refresh_summaries
from playmart.warehouse.schema import SONGPLAYS, TIME
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import (
    Warehouse,
    partition_predicate,
    partition_value_expr,
)
from playmart.warehouse.table import Table

_ERASURE_COUNTS_SCHEMA = {
    "table_name": "string",
    "ds": "date",
    "rows_before": "bigint",
    "erased": "bigint",
}


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> DataFrame:
    """Delete the rows of each ``userid`` in ``listeners`` from all tables that have that column.

    Only the affected partitions are rewritten, and their old files are deleted.
    ``time`` and ``play_counts`` are refreshed from the remaining facts. Raw lines in
    ``quarantine``, input files, exports and streaming journals are not modified.

    Returns ``rows_before``, ``rows_after`` and the ``erased_listeners`` count for each
    ``table_name`` and ``ds`` that had rows. Erasure is idempotent.
    """
    spark = warehouse.spark
    has_time_table = warehouse.exists(TIME)
    table_names = {SONGPLAYS.name, *warehouse.table_names()}
    stored_tables = run_concurrently(
        spark, [partial(warehouse.as_stored, name) for name in sorted(table_names)]
    )
    tables = [table for table in stored_tables if "userid" in table.columns]
    counts_before = (
        [(TIME.name, None, warehouse.read(TIME).count(), None)]
        if has_time_table
        else []
    )
    with Scratch(spark) as scratch:
        user_ids = scratch.keep(listeners.select("userid").dropna().distinct())
        for counts in run_concurrently(
            spark, [partial(_erase_from_table, warehouse, t, user_ids) for t in tables]
        ):
            counts_before += counts

    remaining_dfs = [
        _tag_with_table_name(table, _ensure_ds_column(warehouse.read(table)))
        for table in tables
    ]
    if has_time_table:
        refresh_summaries(warehouse)
        remaining_dfs.append(
            _tag_with_table_name(
                TIME, _ensure_ds_column(warehouse.read(TIME).drop("ds"))
            )
        )
    return aggregate_by(
        union_all(
            [
                create_small_df(spark, _ERASURE_COUNTS_SCHEMA, counts_before),
                *remaining_dfs,
            ]
        ),
        ["table_name", "ds"],
        rows_before="sum(rows_before)",
        rows_after="count_if(rows_before IS NULL)",
        erased_listeners="sum(erased)",
    ).filter("rows_before > 0")


def _erase_from_table(
    warehouse: Warehouse, table: Table, erased: DataFrame
) -> list[tuple]:
    """Erase listeners from one table. Return original row and erased listener counts per ``ds``."""
    df = warehouse.read(table.revealed)
    partition_expr = (
        f"{partition_value_expr(table) if table.partition_by else 0} AS place"
    )
    listener_counts = aggregate_by(
        _ensure_ds_column(df), [partition_expr, "ds", "userid"], size="count(*)"
    )
    flagged = listener_counts.join(
        erased.selectExpr("userid", "userid AS found"), "userid", "left"
    )
    counts = aggregate_by(
        flagged, ["ds"], size="sum(size)", erased="count(DISTINCT found)"
    ).collect()
    if any(row.erased for row in counts):
        join_erased = partial(
            spread_join, right=erased, keys=["userid"], spread_by=table.data_columns
        )
        if table.partition_by:
            affected_partitions = distinct_values(
                flagged.filter("found IS NOT NULL"), "place"
            )
            remaining = join_erased(
                df.filter(partition_predicate(table, affected_partitions)),
                how="left_anti",
            )
            warehouse.replace_partitions(table, remaining, affected_partitions)
        else:
            warehouse.replace(table, join_erased(df, how="left_anti"))
    return [(table.name, *row) for row in counts]


def _ensure_ds_column(df: DataFrame) -> DataFrame:
    if "ds" in df.columns:
        return df.withColumn("ds", df["ds"].cast("date"))
    return df.selectExpr("*", "cast(NULL AS date) AS ds")


def _tag_with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{literal(table.name)} AS table_name", "ds")
