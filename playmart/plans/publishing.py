"""Validate stored tables by name and export each to a single file with a predictable name."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.errors import QualityCheckError, TableNotFoundError
from playmart.operators.frames import create_small_df
from playmart.session import run_concurrently
from playmart.warehouse.export import export_text
from playmart.warehouse.files import FileSystem
from playmart.warehouse.storage import Warehouse

EXPORTED = "exported"

_REPORT_SCHEMA = {
    "table_name": "string",
    "status": "string",
    "row_count": "bigint",
    "file_key": "string",
    "size_bytes": "bigint",
}


@dataclass(frozen=True)
class PublishResult:
    """A table's export result: ``exported``, ``absent``, ``empty`` or ``target_exists`` (skipped)."""

    table_name: str
    status: str
    row_count: int | None = None
    file_key: str | None = None
    size_bytes: int | None = None


def publish_tables(
    warehouse: Warehouse,
    table_names: Sequence[str],
    run_date: dt.date,
    export_location: str,
    *,
    overwrite: bool = False,
) -> list[PublishResult]:
    """Export each named, non-empty table to the file ``<name>_<date>``, dropping its ``ds`` column.

    One table's failure doesn't stop the others, and no table is created or modified.
    """
    fs = FileSystem(warehouse.spark, export_location)

    def publish_table(name: str) -> PublishResult:
        try:
            df = warehouse.read(warehouse.table(name))
        except TableNotFoundError:
            return PublishResult(name, "absent")
        if not (row_count := df.count()):
            return PublishResult(name, "empty", 0)
        file_key = f"{name}_{run_date}"
        target_path = f"{export_location.rstrip('/')}/{file_key}"
        try:
            export_text(
                df.drop("ds"), target_path, single_file=True, overwrite=overwrite
            )
        except FileExistsError:
            return PublishResult(name, "target_exists", row_count)
        return PublishResult(name, EXPORTED, row_count, file_key, fs.size(target_path))

    return run_concurrently(
        warehouse.spark,
        [partial(publish_table, name) for name in dict.fromkeys(table_names)],
    )


def publication_report(
    spark: SparkSession, results: Sequence[PublishResult]
) -> DataFrame:
    """Return the publish results as a DataFrame with one row per table."""
    return create_small_df(spark, _REPORT_SCHEMA, list(map(astuple, results)))


def require_published(results: Sequence[PublishResult]) -> None:
    """Raise ``QualityCheckError`` if any tables weren't exported, listing each with its status."""
    if failures := [
        f"{r.table_name}: {r.status}" for r in results if r.status != EXPORTED
    ]:
        raise QualityCheckError(failures)
