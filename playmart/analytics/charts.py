"""Track and artist rankings by event time and location."""

from pyspark.sql import DataFrame

from playmart.analytics.calendar import Period
from playmart.functions.times import utc_date, week_start
from playmart.operators.frames import aggregate_by
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import spread_join
from playmart.star.events import (
    RECORDING_KEY,
    TRACK_KEY,
    deduplicate_events,
    filter_not_null,
    filter_play_events,
)
from playmart.star.facts import build_recording_lookup, join_distinct_plays
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.scratch import Scratch, materialize

MOST_PLAYED_FIRST = "plays DESC, artist, song"
COUNTS_PER_TASK = 500_000


def trailing_top_tracks(events: DataFrame, period: Period, days: int = 7) -> DataFrame:
    """Return the ten most played tracks in the ``days``-day window ending on each ``chart_date``.

    Plays are pre-aggregated by track and day, then repartitioned by track before being exploded
    to chart dates, so the exploded rows aren't shuffled. Spark sizes partitions by shuffle bytes
    and can't anticipate the fan-out, so the partition count is derived from the exploded row count.
    """
    play_events = filter_play_events(events, *TRACK_KEY).filter(
        period.reaching_back(days - 1).holds_millis("ts")
    )
    plays = deduplicate_events(play_events, *TRACK_KEY, "ts")
    daily = materialize(
        aggregate_by(plays, [f"{utc_date('ts')} AS day", *TRACK_KEY], plays="count(*)")
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    by_track = daily.repartition(
        max(parallelism, daily.count() * days // COUNTS_PER_TASK + 1), *TRACK_KEY
    )
    trailing_counts = aggregate_by(
        by_track.selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_later"),
        ["date_add(day, days_later) AS chart_date", *TRACK_KEY],
        plays="sum(plays)",
    )
    counts_in_period = trailing_counts.filter(period.holds_date("chart_date"))
    return top_n_per_group(counts_in_period, MOST_PLAYED_FIRST, per=["chart_date"])


def weekly_chart(events: DataFrame) -> DataFrame:
    """Return each week's top ten tracks with their ``previous_place`` and ``weeks_on_chart``.

    The previous week's rank may be far outside the top ten. To avoid sorting a whole week in one
    task, it is computed by counting the tracks that ranked ahead of each of the ten entries.
    """
    scratch = Scratch(events.sparkSession)
    plays = deduplicate_events(
        filter_play_events(events, *TRACK_KEY, "ts"), *TRACK_KEY, "ts"
    )
    week_sql = f"{week_start(utc_date('ts'))} AS week_start"
    weekly = scratch.keep(aggregate_by(plays, [week_sql, *TRACK_KEY], plays="count(*)"))
    chart = scratch.keep(top_n_per_group(weekly, MOST_PLAYED_FIRST, per=["week_start"]))

    join_keys = ["week_start", *TRACK_KEY]
    previous_week = weekly.selectExpr(
        "date_add(week_start, 7) AS week_start",
        *TRACK_KEY,
        "struct(-plays, artist, song) AS standing",
    )
    chart_sort_keys = scratch.keep(previous_week.join(chart, join_keys, "left_semi"))
    all_sort_keys = previous_week.selectExpr("week_start", "standing AS rival")
    pairs = spread_join(
        all_sort_keys, chart_sort_keys, ["week_start"], spread_by=["rival"]
    )
    previous_ranks = aggregate_by(
        pairs.filter("rival <= standing"), join_keys, previous_place="int(count(*))"
    )
    return chart.join(previous_ranks, join_keys, "left").selectExpr(
        "week_start",
        "place",
        *TRACK_KEY,
        "plays",
        "previous_place",
        "row_number() OVER (PARTITION BY artist, song ORDER BY week_start) AS weeks_on_chart",
    )


def top_artists_by_location(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the top ten artists by listening time for each listener location.

    A play counts once for each artist id associated with its recording in the catalog.
    """
    plays = filter_play_events(events, *RECORDING_KEY).filter("location != ''")
    artist_lookup = build_recording_lookup(
        filter_not_null(catalog, "artist_id"), "artist_id AS artistid"
    )
    totals = aggregate_by(
        join_distinct_plays(plays, artist_lookup, ["location", "userid"], "inner"),
        ["location", "artistid"],
        total_duration=f"cast(sum(length) AS {TOTAL})",
        plays="count(*)",
        listeners="count(DISTINCT userid)",
    )
    return top_n_per_group(totals, "total_duration DESC, artistid", per=["location"])
