"""The ledger of daily runs: a warehouse table that records each date's load status."""

import datetime as dt
import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.operators.frames import max_by_key, create_small_df
from playmart.warehouse.schema import TOTAL
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

STARTED = "started"
LOAD_FAILED = "load_failed"
GATE_FAILED = "gate_failed"
EXPORTED = "exported"

_RANKING_TYPE = f"array<struct<place: int, title: string, total_duration: {TOTAL}>>"
LOAD_LEDGER = Table(
    "load_ledger",
    {
        "ds": "date",
        "recorded_ns": "bigint",
        "status": "string",
        "detail": "string",
        "earlier_export": "string",
        "ranking": _RANKING_TYPE,
    },
)


class RankingEntry(NamedTuple):
    """One entry in a top-ten ranking."""

    place: int
    title: str | None
    total_duration: int | None


@dataclass(frozen=True)
class Outcome:
    """A date's load status, with the failure reason or the exported ``ranking``.

    If a previously exported date fails, ``earlier_export`` records whether that export is still
    valid because no facts changed (``stands``) or has been retracted (``withdrawn``).
    """

    day: dt.date
    status: str
    detail: str = ""
    earlier_export: str | None = None
    ranking: Sequence[RankingEntry] = ()

    @classmethod
    def of_gate(cls, day: dt.date, failures: Sequence[str]) -> "Outcome":
        return cls(day, GATE_FAILED if failures else EXPORTED, "; ".join(failures))

    @property
    def failures(self) -> list[str]:
        return self.detail.split("; ") if self.status == GATE_FAILED else []


class Ledger:
    """An append-only log of outcomes, where each date's latest entry is its current state."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def record(self, outcomes: Sequence[Outcome]) -> None:
        """Append outcomes to the ledger."""
        recorded_ns = time.time_ns()
        rows = [
            (
                o.day,
                recorded_ns,
                o.status,
                o.detail,
                o.earlier_export,
                _ranking_to_json(o.ranking),
            )
            for o in outcomes
        ]
        entries = create_small_df(
            self.warehouse.spark, LOAD_LEDGER.types | {"ranking": "string"}, rows
        )
        ranking_expr = f"from_json(ranking, '{_RANKING_TYPE}') AS ranking"
        parsed_entries = entries.selectExpr("* EXCEPT (ranking)", ranking_expr)
        self.warehouse.append(LOAD_LEDGER, parsed_entries.coalesce(1))

    def states(self) -> DataFrame:
        """Return the latest entry for each date."""
        entries = self.warehouse.read_or_empty(LOAD_LEDGER)
        return max_by_key(entries, ["ds"], entries.drop("ds").columns)

    def outcomes(self) -> dict[dt.date, Outcome]:
        """Return the latest outcome for each date that has run."""
        return {
            day: Outcome(
                day,
                status,
                detail,
                earlier_export,
                [RankingEntry(*entry) for entry in ranking or []],
            )
            for day, _, status, detail, earlier_export, ranking in self.states().collect()
        }

    def finished_dates(self) -> set[dt.date]:
        """Return the dates whose last run reached a terminal status, successful or not."""
        return {
            day for day, outcome in self.outcomes().items() if outcome.status != STARTED
        }

    def rankings(self) -> DataFrame:
        """Return one row per date and ranked title; an unranked date has one row with ``place`` 0."""
        exploded = self.states().selectExpr("ds", "status", "inline_outer(ranking)")
        return exploded.fillna({"place": 0})


def _ranking_to_json(ranking: Sequence[RankingEntry]) -> str:
    return json.dumps([entry._asdict() for entry in ranking], default=int)
