"""Gap-based sessionization of plays, across a listener's devices and app sessions."""

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.functions.times import DAY_MS, MINUTE_MS
from playmart.operators.copies import with_fingerprint
from playmart.operators.frames import union_all
from playmart.operators.sequences import merge_intervals
from playmart.star.events import EVENT_COLUMNS, filter_play_events
from playmart.streaming.job import StreamJob, day_slot, get_day_partitions_around
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.table import Table

SESSION_GAP_MS = 30 * MINUTE_MS

# Sessions are partitioned by start day. The few that are long enough for a play two days later
# to extend them go in a dedicated partition.
LONG_SESSION_MS = DAY_MS - SESSION_GAP_MS
LONG_SESSION_PARTITION = -1
LISTENING_SPELLS = Table(
    "listening_spells",
    {
        "userid": "bigint",
        "start_ts": "bigint",
        "end_ts": "bigint",
        "plays": "bigint",
        "seconds": TOTAL,
        "day_slot": "int",
    },
    partition_by="day_slot",
)


class ListeningSpellsJob(StreamJob):
    """Maintains ``listening_spells``. An arbitrarily late play can extend or merge sessions."""

    journal_partitions = ("day_slot",)

    def changes(self, source: DataFrame) -> DataFrame:
        plays = filter_play_events(source, "userid", "ts")
        fingerprinted_df = with_fingerprint(
            plays, ["userid", "ts", "length"], EVENT_COLUMNS
        )
        return fingerprinted_df.selectExpr("*", f"{day_slot('ts')} AS day_slot")

    def apply(self, changes: DataFrame) -> None:
        days = get_day_partitions_around(changes, before=1, after=1) | {
            LONG_SESSION_PARTITION
        }
        self.replace_once(LISTENING_SPELLS, self.spells_of(days, changes), days)

    def spells_of(self, days: set[int], changes: DataFrame) -> DataFrame:
        """Return the updated sessions for ``days``, re-merging only listeners in ``changes``."""
        play_intervals = self.first_arrivals(changes, days).selectExpr(
            "userid",
            "ts AS start_ts",
            "ts AS end_ts",
            "1L AS plays",
            "coalesce(length, 0) AS seconds",
        )
        existing_df = self.warehouse.read_or_empty(LISTENING_SPELLS).filter(
            is_in("day_slot", days)
        )
        listeners = changes.select("userid").distinct()
        intervals = union_all(
            [existing_df.join(listeners, "userid", "semi"), play_intervals]
        )
        merged_df = merge_intervals(
            intervals, "userid", SESSION_GAP_MS, sums=["plays", "seconds"]
        )
        partition_expr = f"if(end_ts - start_ts > {LONG_SESSION_MS}, {LONG_SESSION_PARTITION}, {day_slot('start_ts')})"
        unchanged_df = existing_df.join(listeners, "userid", "anti")
        return union_all(
            [unchanged_df, merged_df.selectExpr("*", f"{partition_expr} AS day_slot")]
        )
