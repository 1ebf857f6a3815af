"""Base class for streaming jobs, which write a stream to a journal and merge it into tables.

A *pass* runs the Structured Streaming query over all available input, writes to Spark's
exactly-once file sink, and then merges that pass's rows into the target tables. Separating the two
steps lets a late event update any stored row, which append-mode aggregations can't do, and leaves
a journal from which the tables can be rebuilt.

Jobs can recover from a crash at any point. The stream resumes from its checkpoint, and a pass that
was journaled but not marked as applied is reapplied before a new one starts.
"""

import time
from abc import ABC, abstractmethod
from bisect import bisect
from collections.abc import Collection, Sequence
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playmart.functions.sql import is_in
from playmart.functions.times import DAY_MS, floor_div
from playmart.operators.copies import FINGERPRINT
from playmart.operators.frames import distinct_values, aggregate_by
from playmart.warehouse.files import FileSystem
from playmart.warehouse.storage import Warehouse, conform_to_schema
from playmart.warehouse.table import Table

MAX_PASSES = 2**31 - 1

# Tables and journals are partitioned by event day modulo this value, so that bad timestamps
# can't cause unbounded growth in the number of partitions or the size of partition lists.
NUM_DAY_PARTITIONS = 1024


def day_slot(millis: str) -> str:
    """Return a SQL expression that maps epoch milliseconds to a day partition."""
    return f"cast(pmod({floor_div(millis, DAY_MS)}, {NUM_DAY_PARTITIONS}) AS int)"


def get_day_partitions_around(
    df: DataFrame, before: int = 0, after: int = 0
) -> set[int]:
    """Return each ``day_slot`` in ``df``, plus the given number of slots before and after it."""
    days = distinct_values(df, "day_slot")
    return {
        (day + offset) % NUM_DAY_PARTITIONS
        for day in days
        for offset in range(-before, after + 1)
    }


class StreamJob(ABC):
    """Incrementally updates tables in ``warehouse`` from the streaming DataFrame ``source``.

    ``checkpoint`` is a directory on shared storage, exclusive to this job and these tables.
    """

    journal_partitions: Sequence[str] = ()

    def __init__(self, source: DataFrame, warehouse: Warehouse, checkpoint: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._source = source
        self._journal_schema: StructType | None = None
        self._checkpoint = checkpoint.rstrip("/")
        self._journal = f"{self._checkpoint}/journal"
        self._files = FileSystem(self.spark, checkpoint)
        # Passes are marked as applied in order, so binary search finds the first unapplied one.
        self._pass_no = bisect(range(MAX_PASSES), False, lo=1, key=self._is_unapplied)

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Build the append-mode streaming query that feeds the journal. Called for each pass."""

    @abstractmethod
    def apply(self, changes: DataFrame) -> None:
        """Merge one pass's rows into the tables. Must be idempotent."""

    def catch_up(self) -> None:
        """Update the tables with all available input, then return."""
        self._apply_pending()
        self._run_stream()
        self._apply_pending()

    def follow(self, poll_interval_seconds: float) -> NoReturn:
        """Poll for and process new input until the process is stopped."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)

    def journal(self) -> DataFrame:
        """Read the committed rows of all passes, including ``pass_no``."""
        schema = self._journal_schema or self._numbered_changes().schema
        return self.spark.read.schema(schema).parquet(self._journal)

    def first_arrivals(self, changes: DataFrame, days: Collection[int]) -> DataFrame:
        """Deduplicate this pass's events and drop those seen in earlier passes.

        Events are identified by fingerprint. Duplicates share an event time, so only the journal
        partitions in ``days`` are scanned. ``days`` must include every partition in ``changes``.
        """
        previous_df = self.journal().filter(
            f"pass_no < {self._pass_no} AND {is_in('day_slot', days)}"
        )
        event_columns = changes.drop("pass_no").columns
        combined_df = changes.union(previous_df.select(changes.columns))
        first_seen_df = aggregate_by(
            combined_df, event_columns, first_pass="min(pass_no)"
        )
        return first_seen_df.filter(f"first_pass = {self._pass_no}").drop(
            "first_pass", *FINGERPRINT
        )

    def replace_once(
        self, table: Table, df: DataFrame, partitions: Collection = ()
    ) -> None:
        """Write ``df``, the table's existing rows merged with this pass, exactly once.

        A write-ahead copy is saved under the checkpoint first. On retry the table may already
        include this pass, so that copy is used instead of the recomputed rows. For a partitioned
        table, only the partitions present in ``df`` or listed in ``partitions`` are overwritten.
        """
        write_ahead_path = f"{self._checkpoint}/ahead/{table.name}"
        success_marker = f"{write_ahead_path}/_pass_{self._pass_no}"
        if not self._files.exists(success_marker):
            conform_to_schema(table, df).write.mode("overwrite").parquet(
                write_ahead_path
            )
            self._files.write_text(success_marker, "")
        df = self.spark.read.schema(table.ddl).parquet(write_ahead_path)
        if table.partition_by:
            self.warehouse.replace_partitions(table, df, partitions)
        else:
            self.warehouse.replace(table, df)

    def _numbered_changes(self) -> DataFrame:
        changes = self.changes(self._source).selectExpr(
            "*", f"{self._pass_no} AS pass_no"
        )
        self._journal_schema = changes.schema
        return changes

    def _run_stream(self) -> None:
        writer = (
            self._numbered_changes()
            .writeStream.partitionBy("pass_no", *self.journal_partitions)
            .option("checkpointLocation", f"{self._checkpoint}/stream")
            .trigger(availableNow=True)
        )
        query = writer.start(self._journal, format="parquet")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _apply_pending(self) -> None:
        if self._files.exists(f"{self._journal}/pass_no={self._pass_no}"):
            self.apply(self.journal().filter(f"pass_no = {self._pass_no}"))
            self._files.write_text(self._applied_mark(self._pass_no), "")
            self._pass_no += 1

    def _applied_mark(self, pass_no: int) -> str:
        return f"{self._checkpoint}/applied/{pass_no}"

    def _is_unapplied(self, pass_no: int) -> bool:
        return not self._files.exists(self._applied_mark(pass_no))
