"""Incremental fact table load that ingests each log file once, as it arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.functions.sql import is_in
from playmart.operators.frames import distinct_values, aggregate_by
from playmart.operators.skew import spread_join
from playmart.plans.steps import REJECTION_REASON_EXPR
from playmart.sources.json_lines import parse_lines
from playmart.sources.store import file_date_expr
from playmart.star.events import EVENT_COLUMNS
from playmart.star.facts import songplays_per_date
from playmart.streaming.job import StreamJob
from playmart.warehouse.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

REFUSED_FILES = Table(
    "refused_files",
    {"file_key": "string", "reason": "string", "pass_no": "int"},
    partition_by="pass_no",
    few_partitions_per_write=True,
)


class LogFilesJob(StreamJob):
    """Loads ``ObjectStore.arriving_lines`` into ``songplays``, matched to ``staging_songs``.

    A file with no date in its name, a malformed line or an incomplete play is rejected entirely
    and recorded in ``refused_files``. Dates with new files are rebuilt from the journal's parsed
    events, so a redelivered file adds only its new events and the stream stays stateless.

    Facts written by another job can't be rebuilt from the journal, so files for dates with such
    facts are also rejected. Use ``reload_dates`` to load such a date from all of its files.
    """

    journal_partitions = ("ds",)

    def __init__(
        self,
        source: DataFrame,
        warehouse: Warehouse,
        checkpoint: str,
        paths: Sequence[str],
    ):
        self.paths = paths
        super().__init__(source, warehouse, checkpoint)

    def changes(self, source: DataFrame) -> DataFrame:
        dated_df = source.selectExpr("*", f"{file_date_expr('file_key')} AS ds")
        rejection_expr = f"if(ds IS NULL, 'no_date in ' || file_key, {REJECTION_REASON_EXPR}) AS refusal"
        parsed_df = parse_lines(dated_df, STAGING_EVENTS, self.paths)
        return parsed_df.selectExpr("file_key", *EVENT_COLUMNS, rejection_expr, "ds")

    def apply(self, changes: DataFrame) -> None:
        catalog = self.warehouse.read(STAGING_SONGS)
        dates = distinct_values(changes, "ds")
        existing_df = self.warehouse.read_or_empty(SONGPLAYS.revealed).filter(
            is_in("ds", dates)
        )
        conflicting_dates = distinct_values(
            existing_df.filter("_streamed IS NULL"), "ds"
        )
        conflict_expr = f"if({is_in('ds', conflicting_dates)}, 'date_loaded_elsewhere in ' || file_key, NULL)"
        checked_df = changes.selectExpr(
            "*", f"coalesce(refusal, {conflict_expr}) AS reason"
        )
        invalid_df = checked_df.filter("reason IS NOT NULL")
        rejected_files = aggregate_by(
            invalid_df, ["file_key", "pass_no"], reason="min(reason)"
        )
        self.warehouse.replace_partitions(REFUSED_FILES, rejected_files)

        accepted_events = spread_join(
            self.journal().filter(
                is_in("ds", set(dates).difference(conflicting_dates))
            ),
            self.warehouse.read(REFUSED_FILES).select("file_key"),
            ["file_key"],
            "left_anti",
            spread_by=["ts"],
        )
        facts = songplays_per_date(accepted_events, catalog).selectExpr(
            "*", "true AS _streamed"
        )
        self.warehouse.replace_partitions(SONGPLAYS, facts)
