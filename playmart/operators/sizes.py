"""Helpers based on Spark's DataFrame size estimates. None of them triggers a job."""

from pyspark.sql import DataFrame

# Spark doesn't create file splits smaller than this, even when cores are idle.
MIN_SPLIT_BYTES = 4 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate: the file size for a scan, a large overestimate for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def ensure_min_partitions(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < num_cores * MIN_SPLIT_BYTES
    return df.repartition(num_cores, *partition_cols) if is_small else df
