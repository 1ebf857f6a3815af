"""Bike-share station traffic reports."""

from dataclasses import replace

from pyspark.sql import DataFrame

from playmart.functions.times import truncate_to_hour
from playmart.operators.copies import deduplicate_by_fingerprint
from playmart.operators.frames import aggregate_by
from playmart.sources.datasets import BIKE_TRIPS
from playmart.warehouse.storage import Warehouse

TRIPS = replace(BIKE_TRIPS, name="trips")


def load_station_traffic(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite the ``trips`` table, creating it if needed, and publish ``station_traffic`` from it."""
    warehouse.create_tables([TRIPS])
    warehouse.replace(TRIPS, trips)
    return warehouse.publish("station_traffic", station_traffic(warehouse.read(TRIPS)))


def station_traffic(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per station id and name, excluding null station ids."""
    endpoints = trips.selectExpr(
        """stack(2, from_station_id, from_station_name, true, to_station_id, to_station_name, false)
           AS (station_id, station_name, departs)"""
    )
    return aggregate_by(
        endpoints.filter("station_id IS NOT NULL"),
        ["station_id", "station_name"],
        num_departures="count_if(departs)",
        num_arrivals="count_if(NOT departs)",
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute each station's hourly traffic and cumulative net flow of bikes from deduplicated trips.

    The running sum processes one row per station and hour, regardless of trip volume.
    """
    columns = ("from_station_id", "start_time", "to_station_id", "end_time")
    endpoints = deduplicate_by_fingerprint(trips, trips.columns, columns).selectExpr(
        """stack(2, from_station_id, start_time, true, to_station_id, end_time, false)
           AS (station_id, moment, departs)"""
    )
    hourly = aggregate_by(
        endpoints.filter("station_id IS NOT NULL AND moment IS NOT NULL"),
        ["station_id", f"{truncate_to_hour('moment')} AS hour_start"],
        departures="count_if(departs)",
        arrivals="count_if(NOT departs)",
    )
    balance_sql = (
        "sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour_start)"
    )
    return hourly.selectExpr("*", f"{balance_sql} AS balance")
