"""Merge-on-read for tables stored as a base layer plus recent row revisions."""

from pyspark.sql import DataFrame

from playmart.operators.frames import max_by_key

REVISION, LAYER = "revision", "revision_layer"
BASE, RECENT = "base", "recent"


def get_latest_revisions(df: DataFrame) -> DataFrame:
    """Return the latest revision per key (the first column) without aggregating the base layer."""
    columns = df.drop(LAYER).columns
    key, *value_columns = [name for name in columns if name != REVISION]
    base_df, recent_df = (df.filter(f"{LAYER} = '{layer}'") for layer in (BASE, RECENT))
    latest_df = max_by_key(recent_df, [key], [REVISION, *value_columns])
    return (
        base_df.join(recent_df.select(key), key, "anti")
        .select(columns)
        .union(latest_df.select(columns))
    )
