"""Dashboard OLAP cube of listening metrics by weekday, hour, subscription level and release decade."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.functions.times import utc_date, utc_hour, weekday_from_sunday
from playmart.operators.frames import aggregate_by, union_all
from playmart.star.events import filter_play_events
from playmart.star.facts import build_recording_lookup, join_distinct_plays
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.scratch import materialize

DIMENSIONS = ("weekday", "hour", "level", "decade")

_UNKNOWN_HOUR = 24
_ALL_HOURS = 25


def listening_cube(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ``plays``, exact distinct ``listeners`` and ``total_duration`` for all 16 grouping sets.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, from 8 for weekday down to 1 for decade.
    It distinguishes subtotals from null dimension values.
    """
    decade_lookup = build_recording_lookup(
        catalog, "if(year > 0, year - year % 10, NULL) AS decade"
    )
    by_listener = aggregate_by(
        join_distinct_plays(
            filter_play_events(events), decade_lookup, ["level", "userid"]
        ),
        [
            f"{weekday_from_sunday(utc_date('ts'))} AS weekday",
            f"{utc_hour('ts')} AS hour",
            "level",
            "decade",
            "userid",
        ],
        plays="sum(coalesce(copies, 1))",
        seconds="sum(copies * length)",
    )
    by_listener = materialize(by_listener)
    return aggregate_by(
        union_all(
            [
                _aggregate_additive_measures(by_listener),
                _count_distinct_listeners(by_listener),
            ]
        ),
        ["rolled_up", *DIMENSIONS],
        plays="sum(plays)",
        listeners="coalesce(sum(listeners), 0)",
        total_duration=f"cast(coalesce(sum(seconds), 0) AS {TOTAL})",
    )


def _aggregate_additive_measures(by_listener: DataFrame) -> DataFrame:
    """Roll up additive measures from the cube's finest grain, which has few rows."""
    base_cells = aggregate_by(
        by_listener, DIMENSIONS, plays="sum(plays)", seconds="sum(seconds)"
    )
    return base_cells.cube(*DIMENSIONS).agg(
        expr("cast(grouping_id() AS int) AS rolled_up"),
        expr("sum(plays) AS plays"),
        expr("sum(seconds) AS seconds"),
    )


def _count_distinct_listeners(by_listener: DataFrame) -> DataFrame:
    """Count distinct listeners separately for each cell, since distinct counts aren't additive.

    Each listener's hours are encoded as an integer bitmask. This shuffles one row per listener
    and cell of a three-dimensional cube, far fewer rows than with four dimensions.
    """
    hour_mask_sql = (
        f"shiftleft(1, coalesce(hour, {_UNKNOWN_HOUR})) | shiftleft(1, {_ALL_HOURS})"
    )
    other_dims = ("weekday", "level", "decade")
    subsets = [
        [name for n, name in enumerate(other_dims) if subset >> n & 1]
        for subset in range(8)
    ]
    hour_masks = (
        by_listener.filter("userid IS NOT NULL")
        .groupingSets(
            [["userid", *subset] for subset in subsets], "userid", *other_dims
        )
        .agg(
            expr(
                "8 * grouping(weekday) + 2 * grouping(level) + grouping(decade) AS summed"
            ),
            expr(f"bit_or({hour_mask_sql}) AS hours"),
        )
    )
    hour_slots = hour_masks.selectExpr(
        "*", f"explode(sequence(0, {_ALL_HOURS})) AS slot"
    )
    return aggregate_by(
        hour_slots.filter("bit_get(hours, slot) = 1"),
        [
            f"summed + if(slot = {_ALL_HOURS}, 4, 0) AS rolled_up",
            f"if(slot < {_UNKNOWN_HOUR}, slot, NULL) AS hour",
            *other_dims,
        ],
        listeners="count(*)",
    )
