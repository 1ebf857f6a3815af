"""Parquet datasets for the built-in queries, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.warehouse.files import escape_glob
from playmart.warehouse.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS
from playmart.warehouse.table import Table

_ARCHIVED_LINES = {"file_key": "string", "line_no": "bigint", "line": "string"}

LISTEN_EVENTS = Table("listen_events", {**STAGING_EVENTS.columns, "ds": "date"})
SONG_CATALOG = Table("song_catalog", STAGING_SONGS.columns)
LOG_LINES = Table("log_lines", _ARCHIVED_LINES)
SONG_LINES = Table("song_lines", _ARCHIVED_LINES)
LOG_PATHS = Table("log_paths", {"path_no": "bigint", "json_path": "string"})
PRIOR_PLAYS = Table("prior_plays", SONGPLAYS.columns)
PRIOR_USERS = Table("prior_users", USERS.columns)
BIKE_TRIPS = Table(
    "bike_trips",
    {
        "trip_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "from_station_id": "bigint",
        "from_station_name": "string",
        "to_station_id": "bigint",
        "to_station_name": "string",
    },
)

# Retail star schema. Only the columns needed by the brand ranking are declared.
LINE_ITEMS = Table("lineitem", {"l_partkey": "bigint", "l_extendedprice": "double"})
PARTS = Table("part", {"p_partkey": "bigint", "p_brand": "string"})


def read_dataset(spark: SparkSession, data_dir: str, dataset: Table) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference scan."""
    return spark.read.schema(dataset.ddl).parquet(
        escape_glob(f"{data_dir}/{dataset.name}.parquet")
    )
