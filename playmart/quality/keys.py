"""Audits of the primary and foreign keys that the warehouse declares but doesn't enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playmart.functions.sql import literal, quoted
from playmart.operators.copies import FINGERPRINT, with_fingerprint
from playmart.operators.frames import aggregate_by, union_all
from playmart.warehouse.table import Table


def audit_primary_key(table: Table, df: DataFrame) -> DataFrame:
    """Return a one-row summary of null, duplicate and conflicting primary keys in ``df``.

    A key is *repeated* if several rows share it, and *conflicting* if those rows differ. Rows
    differ exactly when their min and max fingerprints do, so one shuffle of a few columns suffices.
    """
    key_stats = aggregate_by(
        with_fingerprint(df, [table.key], df.columns),
        [f"{quoted(table.key)} AS key_value"],
        key_rows="count(*)",
        differ=" OR ".join(
            f"min({hash_col}) != max({hash_col})" for hash_col in FINGERPRINT
        ),
    )
    return key_stats.selectExpr(
        f"{literal(table.name)} AS table_name",
        "coalesce(sum(key_rows), 0) AS row_count",
        "coalesce(sum(key_rows) FILTER (WHERE key_value IS NULL), 0) AS null_keys",
        "count(key_value) AS distinct_keys",
        "count(key_value) FILTER (WHERE key_rows > 1) AS repeated_keys",
        "count(key_value) FILTER (WHERE differ) AS conflicting_keys",
        "coalesce(max(key_rows) FILTER (WHERE key_value IS NOT NULL), 0) AS max_rows_per_key",
    )


def find_orphan_keys(
    facts: DataFrame, dimension_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys missing from their dimension, with fact counts and first/last seen times.

    ``dimension_keys`` maps each dimension name to a single-column DataFrame of its keys. That
    column must be named after the fact table's foreign key. Null foreign keys are ignored.
    """
    reports = []
    for dimension, keys_df in dimension_keys.items():
        (join_key,) = keys_df.columns
        referenced_keys = aggregate_by(
            facts.filter(f"{quoted(join_key)} IS NOT NULL"),
            [quoted(join_key)],
            fact_rows="count(*)",
            first_seen="min(start_time)",
            last_seen="max(start_time)",
        )
        reports.append(
            referenced_keys.join(keys_df.distinct(), join_key, "left_anti").selectExpr(
                f"{literal(dimension)} AS dimension",
                f"cast({quoted(join_key)} AS string) AS missing_id",
                f"* EXCEPT ({quoted(join_key)})",
            )
        )
    return union_all(reports)
