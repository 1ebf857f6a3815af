"""Streaming counts of data quality violations in plays, as an early warning for the daily load."""

from pyspark.sql import DataFrame

from playmart.functions.sql import literal
from playmart.functions.times import utc_date
from playmart.operators.frames import aggregate_by, union_all
from playmart.quality.rules import Expectations, Rule, in_year, not_before_week
from playmart.star.events import filter_play_events
from playmart.streaming.job import StreamJob
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

QUALITY_REPORT = Table(
    "quality_report",
    {
        "ds": "date",
        "rule_name": "string",
        "checked": "bigint",
        "violations": "bigint",
        "passed": "boolean",
    },
)


def build_play_rules(expectations: Expectations) -> dict[str, Rule]:
    """Build event-level equivalents of the fact load and quality gate checks on plays."""
    event_date = utc_date("ts")
    return {
        "required": Rule("userid IS NULL OR sessionid IS NULL OR ts IS NULL"),
        "year": in_year(event_date, expectations.year),
        "week": not_before_week(
            f"weekofyear({event_date})",
            f"year({event_date})",
            expectations.first_week,
            expectations.year,
        ),
        "profile": expectations.profile_rule(),
    }


class QualityMonitorJob(StreamJob):
    """Maintains ``quality_report``, with one row per ``ds`` and rule. Plays are not deduplicated."""

    def __init__(
        self,
        source: DataFrame,
        warehouse: Warehouse,
        checkpoint: str,
        expectations: Expectations = Expectations(),
    ):
        self.rules = build_play_rules(expectations)
        super().__init__(source, warehouse, checkpoint)

    def changes(self, source: DataFrame) -> DataFrame:
        violation_exprs = [
            f"({rule.violated}) AS breaks_{name}" for name, rule in self.rules.items()
        ]
        return filter_play_events(source).selectExpr("ds", *violation_exprs)

    def apply(self, changes: DataFrame) -> None:
        map_entries = ", ".join(
            f"{literal(name)}, count_if(breaks_{name})" for name in self.rules
        )
        daily_counts = aggregate_by(
            changes, ["ds"], checked="count(*)", counts=f"map({map_entries})"
        )
        new_counts = daily_counts.selectExpr(
            "ds", "checked", "explode(counts) AS (rule_name, violations)"
        )
        report = aggregate_by(
            union_all([self.warehouse.read_or_empty(QUALITY_REPORT), new_counts]),
            ["ds", "rule_name"],
            checked="sum(checked)",
            violations="sum(violations)",
            passed="sum(violations) = 0",
        )
        self.replace_once(QUALITY_REPORT, report)
