"""Load staging tables from raw JSON, either failing on bad records or quarantining them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from playmart.errors import LoadRejectedError
from playmart.functions.sql import literal, quoted
from playmart.operators.frames import aggregate_by, union_all
from playmart.session import run_concurrently
from playmart.sources.json_lines import keep_parsed, parse_lines, raise_on_bad_lines
from playmart.sources.json_records import assemble_multiline_records
from playmart.sources.store import ObjectStore
from playmart.warehouse.files import count_input_files
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse
from playmart.warehouse.table import Table

_BAD_RECORD_ERROR = "a bad record stops the load"

QUARANTINE = Table(
    "quarantine",
    {
        "source": "string",
        "file_key": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "line": "string",
    },
)


def read_records(
    store: ObjectStore, *prefixes: str, multiline: bool = False
) -> DataFrame:
    """Read raw records as ``file_key`` and ``line``, plus ``record_no`` if ``multiline``."""
    return (
        assemble_multiline_records(store.numbered_lines(*prefixes))
        if multiline
        else store.lines(*prefixes)
    )


def load_staging_table(
    warehouse: Warehouse,
    table: Table,
    store: ObjectStore,
    prefix: str,
    paths: Sequence[str] | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Atomically overwrite a staging table with the JSON files under a key prefix.

    Rows are parsed and written in a single pass. A bad record fails the write before it commits,
    leaving the table unchanged. Raises ``LoadRejectedError`` on a bad record or if no files exist.
    Returns the stored rows with a leading ``file_key`` column, plus ``record_no`` if ``multiline``.
    """
    records = read_records(store, prefix, multiline=multiline)
    if count_input_files(records) == 0:
        raise LoadRejectedError(f"{table.name}: no file under {prefix}")
    lineage_cols = {name: dtype for name, dtype in records.dtypes if name != "line"}
    table_with_lineage = table.with_hidden(
        **{f"_{name}": dtype for name, dtype in lineage_cols.items()}
    )
    parsed_df = parse_lines(records, table, paths)
    fail_fast_exprs = [
        f"if(fault IS NULL, {name}, raise_error('{_BAD_RECORD_ERROR}')) AS _{name}"
        for name in lineage_cols
    ]
    try:
        warehouse.replace(
            table_with_lineage,
            parsed_df.selectExpr(*map(quoted, table.columns), *fail_fast_exprs),
        )
    except (PySparkException, Py4JJavaError) as error:
        if _BAD_RECORD_ERROR in str(error):
            raise_on_bad_lines(parsed_df, table)
        raise
    stored_df = warehouse.read(table_with_lineage.revealed)
    return stored_df.selectExpr(
        *(f"_{c} AS {c}" for c in lineage_cols), *map(quoted, table.columns)
    )


def manifest_with_counts(manifest: DataFrame, staged_df: DataFrame | None) -> DataFrame:
    """Add each file's ``staged_rows`` count to a manifest, using 0 where nothing was staged."""
    if staged_df is None:
        return manifest.selectExpr("*", "0L AS staged_rows")
    counts = aggregate_by(staged_df, ["file_key"], staged_rows="count(*)")
    return manifest.join(counts, "file_key", "left").fillna({"staged_rows": 0})


@dataclass(frozen=True)
class RawSource:
    """Raw lines (``file_key``, ``line_no``, ``line``) with their target table and JSON paths."""

    lines: DataFrame
    table: Table
    paths: Sequence[str] | None = None


def stage_with_quarantine(
    warehouse: Warehouse, sources: Mapping[str, RawSource]
) -> DataFrame:
    """Stage valid lines and write those that a strict load would reject to ``quarantine``.

    Each line is parsed once. Returns the stored quarantine table.
    """
    spark = warehouse.spark
    with Scratch(spark) as scratch:
        parsed_dfs = run_concurrently(
            spark,
            [
                partial(keep_parsed, s.lines, s.table, s.paths, scratch)
                for s in sources.values()
            ],
        )
        bad_lines = union_all(
            df.filter("fault IS NOT NULL").selectExpr(
                f"{literal(name)} AS source",
                "file_key",
                "line_no",
                "fault AS reason",
                "fault_column AS column_name",
                "line",
            )
            for name, df in zip(sources, parsed_dfs)
        )
        writes = [
            partial(warehouse.replace, source.table, df.filter("fault IS NULL"))
            for source, df in zip(sources.values(), parsed_dfs)
        ]
        run_concurrently(
            spark, [*writes, partial(warehouse.replace, QUARANTINE, bad_lines)]
        )
    return warehouse.read(QUARANTINE)
