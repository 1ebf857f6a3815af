"""Attribution of completed upgrades to the adverts that shortly preceded them."""

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.functions.times import MINUTE_MS, floor_div
from playmart.operators.frames import union_all
from playmart.operators.skew import spread_join
from playmart.star.events import filter_not_null
from playmart.streaming.job import (
    NUM_DAY_PARTITIONS,
    StreamJob,
    day_slot,
    get_day_partitions_around,
)
from playmart.warehouse.table import Table

LOOKBACK_MS = 30 * MINUTE_MS

# Partitioned by the day of the upgrade.
ADVERT_UPGRADES = Table(
    "advert_upgrades",
    {
        "userid": "bigint",
        "upgrade_ts": "bigint",
        "advert_ts": "bigint",
        "day_slot": "int",
    },
    partition_by="day_slot",
)


def adverts_before_upgrades(
    events: DataFrame, lookback_ms: int = LOOKBACK_MS
) -> DataFrame:
    """Return ``userid``, ``upgrade_ts`` and each ``advert_ts`` in the lookback (null if none).

    Events are bucketed into periods the length of the lookback, and each upgrade is joined to its
    own period and the previous one. The range filter then runs per period rather than over a
    listener's full history, and advert bursts from shared accounts are spread across many tasks.
    """

    def bucket_page_events(page: str, ts_alias: str, bucket_expr: str) -> DataFrame:
        distinct_df = (
            events.filter(f"page = '{page}'").select("userid", "ts").distinct()
        )
        return distinct_df.selectExpr(
            "userid", f"ts AS {ts_alias}", f"{bucket_expr} AS period"
        )

    period_expr = floor_div("ts", lookback_ms)
    upgrades = bucket_page_events(
        "UpgradeDone", "upgrade_ts", f"explode(array({period_expr} - 1, {period_expr}))"
    )
    adverts = bucket_page_events("Advert", "advert_ts", period_expr)
    candidates = spread_join(
        adverts, upgrades, ["userid", "period"], spread_by=["advert_ts"]
    )
    pairs = candidates.filter(
        f"upgrade_ts - advert_ts BETWEEN 0 AND {lookback_ms}"
    ).drop("period")
    join_keys = ["userid", "upgrade_ts"]
    all_upgrades, matched_upgrades = (
        df.select(join_keys).distinct() for df in (upgrades, pairs)
    )
    unmatched_upgrades = all_upgrades.join(matched_upgrades, join_keys, "anti")
    return union_all([unmatched_upgrades, pairs])


class AdvertUpgradesJob(StreamJob):
    """Maintains ``advert_upgrades``. A late advert replaces its upgrade's unmatched row.

    A stream-stream outer join cannot retract that row. Instead, pairs for the affected listeners
    and days are recomputed from the journal, which contains only adverts and upgrades.
    """

    journal_partitions = ("day_slot",)

    def changes(self, source: DataFrame) -> DataFrame:
        relevant_events = filter_not_null(source, "userid", "ts").filter(
            "page IN ('Advert', 'UpgradeDone')"
        )
        return relevant_events.selectExpr(
            "userid", "ts", "page", f"{day_slot('ts')} AS day_slot"
        )

    def apply(self, changes: DataFrame) -> None:
        days = get_day_partitions_around(changes, after=1)
        listeners = changes.select("userid").distinct()
        previous_days = {(day - 1) % NUM_DAY_PARTITIONS for day in days}
        journal_df = self.journal().filter(is_in("day_slot", days | previous_days))
        listener_events = spread_join(
            journal_df, listeners, ["userid"], "semi", spread_by=["ts"]
        )
        partition_expr = f"{day_slot('upgrade_ts')} AS day_slot"
        pairs = adverts_before_upgrades(listener_events).selectExpr("*", partition_expr)
        unchanged_df = self.warehouse.read_or_empty(ADVERT_UPGRADES).join(
            listeners, "userid", "anti"
        )
        updated_df = union_all([unchanged_df, pairs]).filter(is_in("day_slot", days))
        self.replace_once(ADVERT_UPGRADES, updated_df)
