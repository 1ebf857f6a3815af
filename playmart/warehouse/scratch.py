"""Scratch space in the cluster's shared directory, configured by ``spark.checkpoint.dir``.

Intermediate results are materialized there as Parquet. This truncates their lineage, tolerates
executor loss, and gives Catalyst accurate size statistics for choosing join strategies.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.session import is_local
from playmart.warehouse.files import FileSystem, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return spark.sparkContext.getCheckpointDir()


class Scratch(FileSystem):
    """A unique temporary directory under the checkpoint directory, or under ``beside`` if given.

    It is deleted when a ``with`` block exits, or otherwise at application shutdown, so DataFrames
    returned to a caller stay readable. No other path is ever deleted.
    """

    def __init__(self, spark: SparkSession, beside: str | None = None):
        self.spark = spark
        name = f"playmart-{uuid.uuid4().hex}"
        self._folder = (
            f"{beside}/_{name}" if beside else f"{get_checkpoint_dir(spark)}/{name}"
        )
        super().__init__(spark, self._folder)
        self.make_folder(self._folder)
        self._hadoop.deleteOnExit(self._path(self._folder))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def new_path(self, prefix: str = "rows") -> str:
        """Return a unique, unused path in this directory."""
        return f"{self._folder}/{prefix}-{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def discard(self) -> None:
        """Delete the directory now. DataFrames materialized in it become unreadable."""
        self._hadoop.delete(self._path(self._folder), True)
        self._hadoop.cancelDeleteOnExit(self._path(self._folder))


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet for the lifetime of the application."""
    return Scratch(df.sparkSession).keep(df)
