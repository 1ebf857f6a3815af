"""Exports of tables as delimited text, for consumers outside the warehouse.

An export has one UTF-8 line per row. There is no header, quoting or escaping, and nulls are written
as empty strings. An existing target raises an error unless ``overwrite`` is set.
"""

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import literal, quoted
from playmart.functions.times import format_timestamp
from playmart.warehouse.files import FileSystem, escape_glob
from playmart.warehouse.scratch import Scratch


def build_export_path(location: str, key_template: str, run_date: dt.date) -> str:
    """Build a run's export path from a template such as ``songpopularity_{date}``."""
    return f"{location.rstrip('/')}/{key_template.format(date=run_date)}"


def export_text(
    df: DataFrame,
    target: str,
    *,
    columns: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    single_file: bool = False,
    overwrite: bool = False,
    delimiter: str = "|",
) -> None:
    """Export ``df`` to the directory ``target``, with each task writing its own file.

    With ``single_file``, ``target`` is the output file path instead. Lines are formatted in
    parallel but written by a single task, and the file is renamed to ``target`` only when complete.
    """
    if not overwrite and FileSystem(df.sparkSession, target).exists(target):
        raise FileExistsError(f"export target {target} exists")
    types = dict(df.dtypes)
    value_exprs = [
        f"coalesce({format_as_text(name, types[name])}, '')"
        for name in columns or types
    ]
    sort_keys = [f"key_{n}" for n in range(len(order_by))]
    lines = df.selectExpr(
        f"concat_ws({literal(delimiter)}, {', '.join(value_exprs)})", *order_by
    )
    lines = lines.toDF("line", *sort_keys)
    if not single_file:
        sorted_df = lines.orderBy(sort_keys) if sort_keys else lines
        sorted_df.select("line").write.mode("overwrite" if overwrite else "error").text(
            target
        )
        return
    single_partition_df = lines.repartition(1)
    sorted_df = (
        single_partition_df.sortWithinPartitions(sort_keys)
        if sort_keys
        else single_partition_df
    )
    with Scratch(df.sparkSession, beside=posixpath.dirname(target)) as scratch:
        temp_dir = scratch.new_path()
        sorted_df.select("line").write.option("maxRecordsPerFile", 0).text(temp_dir)
        scratch.move(scratch.any_data_file(temp_dir), target, overwrite=overwrite)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export into a DataFrame with a single ``line`` column."""
    return spark.read.text(escape_glob(path)).toDF("line")


def format_as_text(column: str, data_type: str) -> str:
    """Return SQL to format a column for exports and reports: plain digits, times to the second."""
    if data_type.startswith("timestamp"):
        return format_timestamp(quoted(column))
    return f"cast({quoted(column)} AS string)"
