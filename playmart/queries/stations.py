"""Reports on the bike-share trips that are loaded into the same warehouse."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics.stations import hourly_net_flow, load_station_traffic
from playmart.queries.workspace import Workspace
from playmart.sources.datasets import BIKE_TRIPS, read_dataset


def station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips and return ``station_traffic``: departures and arrivals per station."""
    workspace = Workspace(spark, data_dir)
    return load_station_traffic(workspace.warehouse, workspace.read(BIKE_TRIPS))


STATION_TRAFFIC_SQL = """
SELECT station_id, station_name, count(*) FILTER (departs) AS num_departures,
       count(*) FILTER (NOT departs) AS num_arrivals
FROM (SELECT from_station_id, from_station_name, true FROM bike_trips
      UNION ALL
      SELECT to_station_id, to_station_name, false FROM bike_trips
     ) t(station_id, station_name, departs)
WHERE station_id IS NOT NULL GROUP BY station_id, station_name"""


def station_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly traffic and cumulative net flow of bikes."""
    return hourly_net_flow(read_dataset(spark, data_dir, BIKE_TRIPS))


STATION_HOURLY_BALANCE_SQL = """
WITH trips AS (SELECT DISTINCT * FROM bike_trips),
ends(station_id, moment, change) AS (
    SELECT from_station_id, start_time, -1 FROM trips
    UNION ALL SELECT to_station_id, end_time, 1 FROM trips),
hourly AS (
    SELECT station_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals
    FROM ends WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL)
SELECT *, sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour_start)::BIGINT
    AS balance
FROM hourly"""
