"""Forecasting of hourly play counts."""

from pyspark.sql import DataFrame

from playmart.analytics.calendar import Period
from playmart.analytics.capacity import hourly_plays


def forecast_hourly_plays(
    events: DataFrame, history: Period, horizon: Period
) -> DataFrame:
    """Return ``forecast_plays`` and the ``actual_plays`` so far for each hour of ``horizon``.

    The forecast is the hour-of-day mean scaled by a day-of-week factor, both estimated from
    ``history``. With 7 + 24 parameters instead of 168, a few weeks of training data are enough.
    """
    hourly_counts = hourly_plays(
        events, Period(history.first, horizon.last)
    ).selectExpr("*", "cast(hour_start AS date) AS day")
    historical_plays = f"if({history.holds_date('day')}, plays, NULL)"
    seasonal_means = hourly_counts.selectExpr(
        "*",
        f"avg({historical_plays}) OVER (PARTITION BY hour(hour_start)) AS hour_mean",
        f"avg({historical_plays}) OVER (PARTITION BY weekday(day)) AS weekday_mean",
    )
    weekday_factor = (
        "coalesce(try_divide(weekday_mean, avg(hour_mean) OVER (PARTITION BY day)), 1)"
    )
    return seasonal_means.filter(horizon.holds_date("day")).selectExpr(
        "hour_start",
        "plays AS actual_plays",
        f"hour_mean * {weekday_factor} AS forecast_plays",
    )
