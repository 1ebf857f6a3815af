"""Streaming source for staged events."""

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.datasets import LISTEN_EVENTS
from playmart.sources.store import BYTES_PER_TRIGGER


def read_event_stream(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream events, including ``ds``, from Parquet files as they are moved into ``folder``."""
    reader = spark.readStream.schema(LISTEN_EVENTS.ddl).options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=bytes_per_trigger,
    )
    return reader.parquet(folder)
