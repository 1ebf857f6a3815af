"""Warehouse storage: a root directory with one Parquet table per subdirectory.

All replacements use dynamic partition overwrite, in which Spark stages the new files and moves
them into place only when the job commits. A failed job therefore leaves existing rows intact, and
new rows can be derived from the table they overwrite. Unpartitioned tables are stored in the
single partition ``edition=live``.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playmart.errors import TableNotFoundError
from playmart.functions.sql import literal, is_in, quoted
from playmart.operators.frames import create_empty_df, create_small_df, union_all
from playmart.session import run_concurrently
from playmart.warehouse.files import FileSystem, escape_glob
from playmart.warehouse.revisions import LAYER, REVISION, get_latest_revisions
from playmart.warehouse.schema import CORE_TABLES, TABLES
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.table import Table

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
COLUMN_REPORT_SCHEMA = {
    "table_name": "string",
    "column_no": "int",
    "column_name": "string",
    "data_type": "string",
    "required": "boolean",
}

_EDITION, _LIVE = "edition", "live"


class Warehouse:
    """Reads and writes the tables under ``location``. All state is kept in storage.

    These methods do not validate their input; ``playmart.warehouse.loading`` validates rows first.
    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def partition_path(self, table: Table, partition: object) -> str:
        return f"{self.path(table)}/{table.partition_by or _EDITION}={partition}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written. A failed initial write doesn't count."""
        return self.files.any_data_file(self.path(table)) is not None

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition values as they appear in directory names."""
        prefix = f"{table.partition_by or _EDITION}="
        names = self.files.names_in(self.path(table))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def create_tables(self, tables: Sequence[Table] = CORE_TABLES) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing_tables = [table for table in tables if not self.exists(table)]
        run_concurrently(
            self.spark,
            [partial(self._write_no_rows, table) for table in missing_tables],
        )
        return [table.name for table in missing_tables]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current data. Raise ``TableNotFoundError`` if it was never written."""
        if not self.exists(table):
            raise TableNotFoundError(table.name, self.location)
        df = self.spark.read.schema(table.ddl).parquet(escape_glob(self.path(table)))
        return df.selectExpr(*map(quoted, table.columns))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table for an incremental job, or return an empty DataFrame if it is missing."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table.types)
        )

    def table(self, name: str) -> Table:
        """Return a stored table's definition from ``TABLES``, or else infer it from its files."""
        is_declared = name in TABLES and self.exists(TABLES[name])
        return TABLES[name] if is_declared else self.as_stored(name)

    def rows_of(self, name: str) -> DataFrame:
        """Read a table by name. If it stores revisions, return only the latest for each key."""
        table = self.table(name)
        df = self.read(table)
        return (
            get_latest_revisions(df).drop(REVISION)
            if table.partition_by == LAYER
            else df
        )

    def as_stored(self, name: str) -> Table:
        """Infer a table's columns, hidden columns and partitioning from its files."""
        if not (name.isidentifier() and self.exists(table := Table(name, {}))):
            raise TableNotFoundError(name, self.location)
        entry = self.files.any_data_file(self.path(table)).rpartition("/")[2]
        partition_column = entry.partition("=")[0] if "=" in entry else None
        df = self.spark.read.parquet(escape_glob(self.path(table)))
        if partition_column == _EDITION:
            df, partition_column = df.drop(_EDITION), None
        types = {name: dtype.replace("void", "string") for name, dtype in df.dtypes}
        hidden = {name: types.pop(name) for name in list(types) if name.startswith("_")}
        return replace(
            table, columns=types, hidden=hidden, partition_by=partition_column
        )

    def table_names(self) -> list[str]:
        """Return the names of all stored tables."""
        names = filter(str.isidentifier, sorted(self.files.names_in(self.location)))
        return [
            name for name in names if self._holds_parquet(f"{self.location}/{name}")
        ]

    def register_views(self, tables: Sequence[Table] | None = None) -> None:
        """Register temporary views over the current data in ``tables`` (all tables by default)."""
        for name in (
            self.table_names() if tables is None else [table.name for table in tables]
        ):
            self.rows_of(name).createOrReplaceTempView(name)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without checking them against existing data."""
        self._give_layout(table)
        self._writer(table, df, regroup=True).mode("append").parquet(self.path(table))
        self.create_tables([table])

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._give_layout(table)
        self._swap_in(
            table, self._writer(table, df, regroup=True), self.partitions(table)
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, covering: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``covering``."""
        self._swap_in(
            table, self._writer(table, df, regroup=len(covering) != 1), covering
        )

    def empty_partitions(self, table: Table, partitions: Collection) -> None:
        """Truncate the given partitions."""
        run_concurrently(
            self.spark, [partial(self._write_no_rows, table, p) for p in partitions]
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the data and schema of table ``name``, then read it back."""
        table = Table(name, dict(df.dtypes))
        self.replace(table, df)
        return self.read(table)

    def describe(self, tables: Sequence[Table] = CORE_TABLES) -> DataFrame:
        """Return one row per stored column, with its data type and its table's row count."""
        stored_tables = run_concurrently(
            self.spark, [partial(self.as_stored, t.name) for t in tables]
        )
        columns = [
            (
                table.name,
                position,
                name,
                stored_table.types[name],
                name in table.required,
            )
            for table, stored_table in zip(tables, stored_tables)
            for position, name in enumerate(stored_table.data_columns, start=1)
        ]
        row_counts_df = union_all(
            self.read(table).selectExpr(
                f"{literal(table.name)} AS table_name", "count(*) AS row_count"
            )
            for table in tables
        )
        return create_small_df(self.spark, COLUMN_REPORT_SCHEMA, columns).join(
            row_counts_df, "table_name"
        )

    def _writer(self, table: Table, df: DataFrame, regroup: bool) -> DataFrameWriter:
        df = conform_to_schema(table, df)
        if table.partition_by is None:
            return df.selectExpr("*", f"'{_LIVE}' AS {_EDITION}").write.partitionBy(
                _EDITION
            )
        if regroup and not table.few_partitions_per_write:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", table.partition_by)
        return df.write.partitionBy(table.partition_by)

    def _swap_in(
        self, table: Table, writer: DataFrameWriter, covering: Collection
    ) -> None:
        old_files = {
            p: self.files.any_data_file(self.partition_path(table, p)) for p in covering
        }
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), "overwrite"
        )
        # If an old file still exists after the overwrite, its partition received no new rows.
        stale_partitions = [
            p
            for p, old_file in old_files.items()
            if old_file and self.files.exists(old_file)
        ]
        self.empty_partitions(table, stale_partitions)
        self.create_tables([table])

    def _give_layout(self, table: Table) -> None:
        """Migrate an unpartitioned Parquet directory from another tool to a partitioned layout."""
        if self.exists(table) and not self.partitions(table):
            with Scratch(self.spark) as scratch:
                source_table = (
                    self.as_stored(table.name) if table.partition_by is None else table
                )
                writer = self._writer(
                    source_table,
                    scratch.keep(self.read(source_table.revealed)),
                    regroup=True,
                )
                static_writer = writer.option("partitionOverwriteMode", "static")
                static_writer.parquet(self.path(table), "overwrite")

    def _holds_parquet(self, directory: str) -> bool:
        entry = self.files.any_data_file(directory) or ""
        return entry.endswith(".parquet") or "=" in entry.rpartition("/")[2]

    def _write_no_rows(self, table: Table, partition: object = NULL_PARTITION) -> None:
        path = self.partition_path(table, partition if table.partition_by else _LIVE)
        types = {
            name: table.revealed.types[name] for name in table.revealed.data_columns
        }
        create_empty_df(self.spark, types).write.mode("overwrite").parquet(path)


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select the table's columns from ``df`` by name, in schema order and cast to schema types."""
    missing_hidden = table.hidden.keys() - set(df.columns)
    return df.selectExpr(
        *(
            f"cast({'NULL' if name in missing_hidden else quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in table.revealed.types.items()
        )
    )


def partition_value_expr(table: Table) -> str:
    """Return SQL that formats a date or numeric partition value as in its directory name."""
    return f"coalesce(cast({quoted(table.partition_by)} AS string), '{NULL_PARTITION}')"


def partition_predicate(table: Table, partitions: Collection[str]) -> str:
    """Return a pruning predicate for ``partitions``, which may include the null partition."""
    return is_in(partition_value_expr(table), partitions)


def preview(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows to spot-check a load. The scan stops at the limit."""
    return df.limit(n_rows)
