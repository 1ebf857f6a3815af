"""Final step of every daily run: rank the dates that passed the quality gate and sync exports."""

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal
from playmart.functions.times import dates_between
from playmart.operators.frames import create_small_df, aggregate_by, union_all
from playmart.plans.ledger import EXPORTED, GATE_FAILED, Ledger, Outcome, RankingEntry
from playmart.plans.settings import LoadSettings
from playmart.plans.steps import LoadSteps
from playmart.sources.store import ObjectStore, prefix_date_expr
from playmart.star.popularity import cumulative_rankings
from playmart.warehouse.files import FileSystem
from playmart.warehouse.schema import SONG_POPULARITY, SONGPLAYS, SONGS

WITHDRAWN_FOLDER = "_withdrawn"


class RankingPublisher:
    """Computes rankings and exports one file of ``title|total_duration`` lines per passing date.

    A ranking has only ten rows, so all dates are collected in one Spark job and written directly.
    """

    def __init__(self, steps: LoadSteps):
        self._steps = steps
        self._settings = steps.settings
        self._files = FileSystem(steps.spark, steps.settings.exports)

    def finish(
        self,
        outcomes: Sequence[Outcome],
        otherwise: Sequence[RankingEntry] | None = None,
    ) -> list[Outcome]:
        """Rank and export the dates that passed, and only then record the outcomes in the ledger.

        ``songpopularity`` is overwritten with the latest passing date's ranking. If no date passed,
        ``otherwise`` is used when provided.
        """
        steps = self._steps
        passed_dates = [o.day for o in outcomes if o.status == EXPORTED]
        rankings = steps.run(self._rank, passed_dates) if passed_dates else {}
        ranked = [
            replace(outcome, ranking=rankings.get(outcome.day, ()))
            for outcome in outcomes
        ]
        latest_ranking = rankings[max(passed_dates)] if passed_dates else otherwise
        _, *final_outcomes = steps.run_together(
            partial(self._store, latest_ranking),
            *(partial(self._settle, o) for o in ranked),
        )
        steps.run(Ledger(steps.warehouse).record, final_outcomes)
        return final_outcomes

    def export(self, day: dt.date, ranking: Sequence[RankingEntry]) -> None:
        """Write a date's export file, skipping the write if its content is unchanged."""
        path = self._settings.export_target(day)
        entries = sorted(ranking)
        text = "".join(
            f"{title or ''}|{'' if n is None else n}\n" for _, title, n in entries
        )
        if not self._files.exists(path) or self._files.read_text(path) != text:
            self._files.write_text(path, text, overwrite=True)

    def _rank(self, dates: Sequence[dt.date]) -> dict[dt.date, list[RankingEntry]]:
        counts = self._steps.play_counts_up_to(max(dates))
        songs = self._steps.warehouse.read(SONGS)
        rankings = {day: [] for day in dates}
        for day, *fields in cumulative_rankings(
            counts, songs, dates, weight="plays"
        ).collect():
            rankings[day].append(RankingEntry(*fields))
        return {day: sorted(ranking) for day, ranking in rankings.items()}

    def _store(self, ranking: Sequence[RankingEntry] | None) -> None:
        if ranking is not None:
            ranking_df = create_small_df(
                self._steps.spark, SONG_POPULARITY.types, ranking
            )
            self._steps.warehouse.replace(SONG_POPULARITY, ranking_df.coalesce(1))

    def _settle(self, outcome: Outcome) -> Outcome:
        """Export a passing date, or archive its previous export if it now fails the quality gate."""
        path = self._settings.export_target(outcome.day)
        if outcome.status == EXPORTED:
            self.export(outcome.day, outcome.ranking)
        elif self._files.exists(path):
            if outcome.status != GATE_FAILED:
                return replace(outcome, earlier_export="stands")
            archive_path = f"{self._settings.exports}/{WITHDRAWN_FOLDER}/{outcome.day}.{time.time_ns()}"
            self._files.move(path, archive_path)
            return replace(outcome, earlier_export="withdrawn")
        return outcome


def read_stored_outcomes(
    spark: SparkSession, settings: LoadSettings, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return the stored ``status``, ``fact_rows`` and ``export_text`` of each processed date."""
    warehouse = LoadSteps(spark, settings).warehouse
    store = ObjectStore(spark, settings.exports)
    keys = {
        day: settings.export_key.format(date=day)
        for day in dates_between(start_date, end_date)
    }
    exports = store.lines(*keys.values(), whole_files=True)
    date_expr = f"{prefix_date_expr('file_key', keys)} AS ds"
    source_dfs = [
        Ledger(warehouse).states().select("ds", "status"),
        aggregate_by(warehouse.read_or_empty(SONGPLAYS), ["ds"], fact_rows="count(*)"),
        exports.selectExpr(
            date_expr, r"regexp_replace(line, r'\n\z', '') AS export_text"
        ),
        store.keys_behind(exports).selectExpr(date_expr, "'' AS export_text"),
    ]
    return aggregate_by(
        union_all(source_dfs).filter(
            f"ds BETWEEN {literal(start_date)} AND {literal(end_date)}"
        ),
        ["ds"],
        status="max(status)",
        fact_rows="coalesce(max(fact_rows), 0)",
        export_text="max(export_text)",
    ).filter("status IS NOT NULL")
