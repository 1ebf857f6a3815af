"""Steps shared by the load jobs. Each is idempotent and is retried on transient failures."""

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal, is_in
from playmart.operators.frames import distinct_values, aggregate_by, union_all
from playmart.plans.settings import LoadSettings
from playmart.plans.staging import read_records, load_staging_table
from playmart.quality.gate import HAS_ROWS, failed_checks, compute_check_counts
from playmart.session import run_concurrently
from playmart.sources.json_lines import parse_error_expr, keep_parsed
from playmart.sources.mapping import read_mapping
from playmart.sources.store import ObjectStore
from playmart.star import dimensions
from playmart.star.events import IS_INCOMPLETE, IS_PLAY
from playmart.star.facts import songplays_per_date
from playmart.star.summaries import PLAY_COUNTS
from playmart.warehouse.loading import require_complete
from playmart.warehouse.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

INCOMPLETE_PLAY = "incomplete_play"

# The reason a parsed line causes its date or file to be rejected from the fact table; null if valid.
REJECTION_REASON_EXPR = (
    f"coalesce({parse_error_expr()},"
    f" if({IS_PLAY} AND {IS_INCOMPLETE}, '{INCOMPLETE_PLAY} in ' || file_key, NULL))"
)


def filter_by_date(df: DataFrame, day: dt.date) -> DataFrame:
    return df.filter(f"ds = {literal(day)}")


def build_catalog_dimensions(catalog: DataFrame) -> list[tuple[Table, DataFrame]]:
    """Build the dimensions derived from the song catalog, as (table, DataFrame) pairs."""
    return [
        (SONGS, dimensions.songs(catalog)),
        (ARTISTS, dimensions.build_artists_dimension(catalog)),
    ]


class LoadSteps:
    """Shared load operations on the input store and warehouse configured in ``settings``."""

    def __init__(self, spark: SparkSession, settings: LoadSettings):
        self.spark = spark
        self.settings = settings
        self.store = ObjectStore(spark, settings.input_location)
        self.warehouse = Warehouse(spark, settings.warehouse_location)
        self.run = settings.retry.run

    def run_together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently, retrying each separately."""
        return run_concurrently(self.spark, [partial(self.run, step) for step in steps])

    def stage_events(self, prefix: str) -> DataFrame:
        """Overwrite ``staging_events`` with the log files under a prefix."""
        paths = read_mapping(self.store, self.settings.mapping_key)
        multiline = self.settings.multiline
        return load_staging_table(
            self.warehouse,
            STAGING_EVENTS,
            self.store,
            prefix,
            paths,
            multiline=multiline,
        )

    def stage_catalog(self) -> DataFrame:
        """Overwrite ``staging_songs`` with the catalog files."""
        prefix = self.settings.songs_prefix
        multiline = self.settings.multiline
        return load_staging_table(
            self.warehouse, STAGING_SONGS, self.store, prefix, multiline=multiline
        )

    def stage_both(self, events_prefix: str) -> list[DataFrame]:
        """Overwrite both staging tables, and return the events and the catalog."""
        return self.run_together(
            partial(self.stage_events, events_prefix), self.stage_catalog
        )

    def parse_dates(
        self, prefixes: Iterable[str], date_expr: str, scratch: Scratch
    ) -> tuple[DataFrame, list[dt.date], dict[dt.date, str]]:
        """Parse the log files of multiple dates in one pass and validate each date as a unit.

        ``date_expr`` is a SQL expression on ``file_key``; files for which it is null are ignored.
        Returns the events with their ``ds``, the accepted dates, and the rejection reason for each
        date that has a bad record or an incomplete play.
        """
        paths = read_mapping(self.store, self.settings.mapping_key)
        records = read_records(self.store, *prefixes, multiline=self.settings.multiline)
        dated_records = records.selectExpr("*", f"{date_expr} AS ds")
        events, delivered_dates = self.run_together(
            partial(keep_parsed, dated_records, STAGING_EVENTS, paths, scratch),
            partial(distinct_values, self.store.keys_behind(records), date_expr),
        )
        events = events.filter("ds IS NOT NULL")
        invalid_df = events.selectExpr(
            "ds", f"{REJECTION_REASON_EXPR} AS reason"
        ).filter("reason IS NOT NULL")
        rejected = dict(
            self.run(aggregate_by(invalid_df, ["ds"], reason="min(reason)").collect)
        )
        return events, [day for day in delivered_dates if day not in rejected], rejected

    def replace_dates(
        self, events: DataFrame, catalog: DataFrame, dates: list[dt.date]
    ) -> None:
        """Overwrite the fact partitions for ``dates`` in one write, clearing any without plays."""
        if dates:
            facts = songplays_per_date(events.filter(is_in("ds", dates)), catalog)
            self.warehouse.replace_partitions(SONGPLAYS, facts, dates)

    def load_star(
        self,
        events: DataFrame,
        catalog: DataFrame,
        facts: DataFrame,
        write_facts: Callable,
    ) -> None:
        """Call ``write_facts`` and overwrite ``users``, ``songs`` and ``artists``.

        Raises ``LoadRejectedError`` before writing if any of the four tables lacks a required value.
        """
        table_dfs = [
            (USERS, dimensions.build_users_dimension(events)),
            *build_catalog_dimensions(catalog),
        ]
        self.run(require_complete, [(SONGPLAYS, facts), *table_dfs])
        self.run_together(write_facts, *self.replacements(table_dfs))

    def replacements(
        self, table_dfs: Iterable[tuple[Table, DataFrame]]
    ) -> list[Callable]:
        """Return an overwrite step for each (table, DataFrame) pair."""
        return [partial(self.warehouse.replace, table, df) for table, df in table_dfs]

    def play_counts_up_to(self, day: dt.date) -> DataFrame:
        """Return the play counts as of ``day``, including rows with a null ``ds``."""
        return self.warehouse.read(PLAY_COUNTS).filter(
            f"ds IS NULL OR ds <= {literal(day)}"
        )

    def failed_checks(
        self, users: DataFrame, dates: Sequence[dt.date]
    ) -> Mapping[dt.date, list[str]]:
        """Return each date's failed quality checks, based on counts per table, check and ``ds``.

        A date's checks cover its own ``users`` rows, all facts up to that date, and the catalog.
        """
        rules = self.settings.expectations.star_rules()
        counts = self.play_counts_up_to(max(dates))
        check_counts = union_all(
            [
                compute_check_counts(
                    SONGPLAYS.name, counts, rules, ["ds"], weight="plays"
                ),
                compute_check_counts(
                    TIME.name,
                    dimensions.time(counts, "ds", "plays"),
                    rules,
                    ["ds"],
                    "plays",
                ),
                compute_check_counts(USERS.name, users, rules, ["ds"]),
                compute_check_counts(SONGS.name, self.warehouse.read(SONGS), rules),
                compute_check_counts(ARTISTS.name, self.warehouse.read(ARTISTS), rules),
            ]
        ).collect()

        failures = {}
        for day in dates:
            totals = Counter({(table.name, HAS_ROWS): 0 for table in STAR_TABLES})
            for ds, table, check, count in check_counts:
                if ds is None or ds == day or (ds < day and table != USERS.name):
                    totals[table, check] += count
            failures[day] = failed_checks(
                (*key, count) for key, count in totals.items()
            )
        return failures
