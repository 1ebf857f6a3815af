"""Merge-on-read tables with one current row per key, where upsert cost scales with changed rows.

An upsert appends the changed rows as a new *revision* without rewriting existing files. Readers
select the latest revision of each key. Revisions are periodically compacted into the base layer.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.warehouse.revisions import (
    BASE,
    LAYER,
    RECENT,
    REVISION,
    get_latest_revisions,
)
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

REVISIONS_PER_COMPACTION = 16


class KeyedTable:
    """A warehouse table that supports upserts. The first column is the key and must not be null."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._key = next(iter(table.columns))
        layered_table = table.with_columns(**{REVISION: "bigint", LAYER: "string"})
        self._stored = replace(
            layered_table, partition_by=LAYER, few_partitions_per_write=True
        )

    def read(self, *, with_revision: bool = False) -> DataFrame:
        """Return the current row for each key."""
        latest_df = get_latest_revisions(self._warehouse.read_or_empty(self._stored))
        return latest_df if with_revision else latest_df.drop(REVISION)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys``."""
        return self.read().join(keys.select(self._key).distinct(), self._key, "semi")

    def upsert(self, updates: DataFrame) -> int:
        """Upsert ``updates``, which must have one row per key. Returns the new revision number."""
        latest_revision, base_revision = 0, 0
        if self._warehouse.exists(self._stored):
            max_revision_exprs = (
                f"max({REVISION})",
                f"max({REVISION}) FILTER (WHERE {LAYER} = '{BASE}')",
            )
            max_revisions = (
                self._warehouse.read(self._stored)
                .selectExpr(*max_revision_exprs)
                .first()
            )
            latest_revision, base_revision = (
                revision or 0 for revision in max_revisions
            )
        metadata_exprs = (
            f"{latest_revision + 1} AS {REVISION}",
            f"'{RECENT if latest_revision else BASE}' AS {LAYER}",
        )
        self._warehouse.append(self._stored, updates.selectExpr("*", *metadata_exprs))
        if latest_revision + 1 - base_revision >= REVISIONS_PER_COMPACTION:
            self.compact()
        return latest_revision + 1

    def compact(self) -> None:
        """Compact revisions into the base layer. The current rows are unchanged at every step."""
        latest_df = self.read(with_revision=True).selectExpr(
            "*", f"'{BASE}' AS {LAYER}"
        )
        self._warehouse.replace_partitions(self._stored, latest_df, [BASE, RECENT])
