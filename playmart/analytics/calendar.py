"""Date ranges for reports."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal
from playmart.functions.times import DAY_MS, HOUR_MS, dates_between, epoch_millis


@dataclass(frozen=True)
class Period:
    """A UTC date range from ``first`` to ``last``, inclusive."""

    first: dt.date
    last: dt.date

    @property
    def start_ms(self) -> int:
        return epoch_millis(self.first)

    @property
    def end_ms(self) -> int:
        """The exclusive end of the period, in epoch milliseconds."""
        return epoch_millis(self.last) + DAY_MS

    @property
    def dates(self) -> list[dt.date]:
        return dates_between(self.first, self.last)

    def reaching_back(self, days: int) -> "Period":
        """Return a copy of the period that starts ``days`` days earlier."""
        return Period(self.first - dt.timedelta(days=days), self.last)

    def holds_millis(self, millis_sql: str) -> str:
        """Return a SQL range predicate on epoch milliseconds that supports Parquet pushdown."""
        return f"({millis_sql} >= {self.start_ms} AND {millis_sql} < {self.end_ms})"

    def holds_date(self, date_sql: str) -> str:
        return f"({date_sql} BETWEEN {literal(self.first)} AND {literal(self.last)})"

    def hours(self, spark: SparkSession) -> DataFrame:
        """Return the start of each hour as ``ts``, so reports can include hours with no events."""
        return spark.range(self.start_ms, self.end_ms, HOUR_MS, numPartitions=1).toDF(
            "ts"
        )
