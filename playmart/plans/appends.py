"""Append facts for multiple dates of already staged events."""

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.operators.frames import create_small_df, aggregate_by, union_all
from playmart.star.facts import songplays_per_date
from playmart.warehouse.loading import missing_required_predicate
from playmart.warehouse.schema import SONGPLAYS
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse

_INPUT_COUNTS_SCHEMA = {"ds": "date", "offered": "bigint", "nulls": "bigint"}


def append_dates(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append each ``ds`` of ``events`` to the fact table, skipping dates missing a required value.

    This is not idempotent: existing rows aren't checked, so a second call duplicates the facts.
    Returns, per date, the input row count (``offered_rows``), the ``null_rows`` among them, whether
    the date was ``accepted``, and its ``stored_rows`` after the append.
    """
    with Scratch(warehouse.spark) as scratch:
        new_facts = scratch.keep(songplays_per_date(events, catalog))
        null_count_expr = f"count_if({missing_required_predicate(SONGPLAYS)})"
        input_counts = aggregate_by(
            new_facts, ["ds"], offered="count(*)", nulls=null_count_expr
        ).collect()
        valid_dates = [row.ds for row in input_counts if not row.nulls]
        warehouse.append(SONGPLAYS, new_facts.filter(is_in("ds", valid_dates)))

    count_dfs = [
        events.select("ds").distinct(),
        create_small_df(warehouse.spark, _INPUT_COUNTS_SCHEMA, input_counts),
        aggregate_by(warehouse.read(SONGPLAYS), ["ds"], stored="count(*)"),
    ]
    return aggregate_by(
        union_all(count_dfs).fillna(0),
        ["ds"],
        offered_rows="sum(offered)",
        null_rows="sum(nulls)",
        accepted="sum(nulls) = 0",
        stored_rows="sum(stored)",
    )
