"""Repairs to stored facts: backfilling catalog matches and removing duplicate loads."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from playmart.functions.numbers import greatest_common_divisor
from playmart.functions.sql import literal, is_in
from playmart.operators.copies import FINGERPRINT, repeat_rows, with_fingerprint
from playmart.operators.frames import distinct_values, aggregate_by, union_all
from playmart.operators.skew import spread_join
from playmart.star.events import RECORDING_KEY
from playmart.star.facts import (
    CATALOG_IDS,
    UNMATCHED_RECORDING_EXPR,
    build_recording_lookup,
    explode_matches,
)
from playmart.warehouse.schema import SONGPLAYS
from playmart.warehouse.storage import Warehouse


def rematch_unmatched_plays(
    warehouse: Warehouse, updated_catalog: DataFrame
) -> list[dt.date]:
    """Backfill song and artist ids for ``songplays`` rows that had no catalog match at load time.

    Each newly matched row is replaced by one row per match, flagged ``_rematched``. A play is
    matched at most once, so rerunning with the same catalog is idempotent. Only partitions with
    new matches are overwritten, and their dates are returned.
    """
    facts = warehouse.read(SONGPLAYS.revealed)
    recordings = build_recording_lookup(updated_catalog, *CATALOG_IDS)
    unmatched = facts.filter("_missed IS NOT NULL").selectExpr(
        "* EXCEPT (songid, artistid, _rematched, _missed)", "_missed.*"
    )
    unmatched_keys = unmatched.select("ds", *RECORDING_KEY).distinct()
    if dates := distinct_values(
        unmatched_keys.join(recordings, list(RECORDING_KEY), "semi"), "ds"
    ):
        candidates = unmatched.filter(is_in("ds", dates))
        joined = spread_join(
            candidates, recordings, RECORDING_KEY, "left", spread_by=["songplay_id"]
        )
        reprocessed = explode_matches(joined).selectExpr(
            "*", "matched AS _rematched", UNMATCHED_RECORDING_EXPR
        )
        already_matched = facts.filter(f"_missed IS NULL AND {is_in('ds', dates)}")
        warehouse.replace_partitions(
            SONGPLAYS, union_all([already_matched, reprocessed])
        )
    return dates


def find_duplicate_loads(facts: DataFrame) -> dict[dt.date, int]:
    """Return the load count for each date that was appended more than once.

    A retry duplicates every row in a partition, but individual rows can also repeat legitimately.
    The load count is therefore the greatest common divisor of the partition's duplicate counts.
    Among n rows there are at most sqrt(2n) distinct counts, which bounds the list collected per
    date.
    """
    fingerprinted = with_fingerprint(facts, ["ds"], facts.drop("ds").columns)
    duplicate_counts = aggregate_by(
        fingerprinted, ["ds", *FINGERPRINT], copies="count(*)"
    )
    distinct_counts = duplicate_counts.select("ds", "copies").distinct()
    load_counts = aggregate_by(
        distinct_counts, ["ds"], loads=greatest_common_divisor("collect_list(copies)")
    )
    return dict(load_counts.filter("loads > 1").collect())


def load_count_expr(load_counts: Mapping[dt.date, int]) -> str:
    """Return a SQL expression for the number of times a row's ``ds`` was loaded."""
    cases = " ".join(
        f"WHEN {literal(day)} THEN {count}L" for day, count in load_counts.items()
    )
    return f"CASE ds {cases} ELSE 1L END" if load_counts else "1L"


def remove_duplicate_loads(warehouse: Warehouse) -> dict[dt.date, int]:
    """Overwrite only the ``songplays`` partitions with duplicate loads, keeping one load each."""
    facts = warehouse.read(SONGPLAYS.revealed)
    duplicate_loads = find_duplicate_loads(facts)
    if duplicate_loads:
        single_load = aggregate_by(
            facts.filter(is_in("ds", duplicate_loads)),
            facts.columns,
            copies=f"count(*) div {load_count_expr(duplicate_loads)}",
        )
        warehouse.replace_partitions(
            SONGPLAYS, repeat_rows(single_load, "copies", spread=True)
        )
    return duplicate_loads
