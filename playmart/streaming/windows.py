"""Play counts and listening time per plan over one-hour sliding event-time windows."""

from functools import partial

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    millis_to_timestamp,
)
from playmart.operators.copies import FINGERPRINT, with_fingerprint
from playmart.operators.frames import aggregate_by, union_all
from playmart.session import run_concurrently
from playmart.sources.datasets import LISTEN_EVENTS
from playmart.star.events import EVENT_COLUMNS, filter_play_events
from playmart.streaming.job import StreamJob, day_slot, get_day_partitions_around
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.table import Table

WINDOW_MS = HOUR_MS
SLIDE_MS = 15 * MINUTE_MS
MAX_DAYS_LATE = 2

_WINDOW_INPUT_COLUMNS = ("ts", "level", "length")

PLAY_WINDOWS = Table(
    "play_windows",
    {
        "window_start": "timestamp_ntz",
        "level": "string",
        "plays": "bigint",
        "seconds": TOTAL,
        "day_slot": "int",
    },
    partition_by="day_slot",
)
SET_ASIDE_PLAYS = Table(
    "set_aside_plays",
    {**LISTEN_EVENTS.columns, "pass_no": "int"},
    partition_by="pass_no",
    few_partitions_per_write=True,
)


class PlayWindowsJob(StreamJob):
    """Aggregates on-time plays into ``play_windows``; quarantines the rest in ``set_aside_plays``.

    A play is on time if its ``ds`` is zero to two days after its event date. This depends only on
    the row itself, so dates may arrive in any order.
    """

    journal_partitions = ("day_slot",)

    def changes(self, source: DataFrame) -> DataFrame:
        is_on_time = (
            f"(unix_date(ds) - {floor_div('ts', DAY_MS)} BETWEEN 0 AND {MAX_DAYS_LATE})"
        )
        plays = filter_play_events(source)
        fingerprinted_df = with_fingerprint(
            plays.filter(is_on_time), _WINDOW_INPUT_COLUMNS, EVENT_COLUMNS
        )
        on_time_df = fingerprinted_df.selectExpr("*", f"{day_slot('ts')} AS day_slot")
        return union_all([plays.filter(f"{is_on_time} IS NOT TRUE"), on_time_df])

    def apply(self, changes: DataFrame) -> None:
        late_df = changes.filter("day_slot IS NULL")
        on_time_df = changes.filter("day_slot IS NOT NULL")
        quarantine_plays = partial(
            self.warehouse.replace_partitions, SET_ASIDE_PLAYS, late_df
        )
        window_input_df = on_time_df.select(
            *_WINDOW_INPUT_COLUMNS, *FINGERPRINT, "day_slot", "pass_no"
        )
        run_concurrently(
            self.spark,
            [quarantine_plays, partial(self._add_to_windows, window_input_df)],
        )

    def _add_to_windows(self, plays: DataFrame) -> None:
        days = get_day_partitions_around(plays, before=1)
        # Pre-aggregate by slide interval so that only the totals are exploded into windows.
        slide_totals = aggregate_by(
            self.first_arrivals(plays, days),
            [f"ts - pmod(ts, {SLIDE_MS}) AS slide", "level"],
            plays="count(*)",
            seconds="coalesce(sum(length), 0)",
        )
        window_starts_expr = f"explode(sequence(slide - {WINDOW_MS - SLIDE_MS}, slide, {SLIDE_MS})) AS start"
        new_totals = slide_totals.selectExpr("*", window_starts_expr).selectExpr(
            f"{millis_to_timestamp('start')} AS window_start",
            "* EXCEPT (slide, start)",
            f"{day_slot('start')} AS day_slot",
        )
        existing_df = self.warehouse.read_or_empty(PLAY_WINDOWS).filter(
            is_in("day_slot", days)
        )
        windows = aggregate_by(
            existing_df.unionByName(new_totals),
            ["day_slot", "window_start", "level"],
            plays="sum(plays)",
            seconds="sum(seconds)",
        )
        self.replace_once(PLAY_WINDOWS, windows)
