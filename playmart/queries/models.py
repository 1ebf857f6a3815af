"""Machine learning queries. Predictive models train only on the earlier days of the month."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics.calendar import Period
from playmart.learning import segments
from playmart.learning.churn import predict_churn_risk
from playmart.learning.embeddings import train_track_embeddings
from playmart.learning.forecast import forecast_hourly_plays
from playmart.learning.recommendations import recommend_tracks
from playmart.queries.workspace import MONTH, read_staged_events

TRAINING_DAYS = Period(MONTH.first, dt.date(2018, 11, 23))
LAST_WEEK = Period(dt.date(2018, 11, 24), MONTH.last)
CHURN_CUTOFF = dt.date(2018, 11, 16)


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed tracks per listener, training on all plays before the last week."""
    return recommend_tracks(
        read_staged_events(spark, data_dir).filter(f"ts < {LAST_WEEK.start_ms}")
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listener's churn risk from the first half of the month."""
    return predict_churn_risk(read_staged_events(spark, data_dir), CHURN_CUTOFF)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segments.segment_listeners(read_staged_events(spark, data_dir))


def hourly_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly plays for the last week, training on the preceding days."""
    return forecast_hourly_plays(
        read_staged_events(spark, data_dir), TRAINING_DAYS, LAST_WEEK
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each track from the play sequences within sessions."""
    return train_track_embeddings(read_staged_events(spark, data_dir))
