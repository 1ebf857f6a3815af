"""Listener churn prediction using logistic regression on past behaviour."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from playmart.functions.times import DAY_MS, epoch_millis
from playmart.operators.frames import aggregate_by
from playmart.star.events import filter_not_null
from playmart.warehouse.scratch import materialize

# Pages whose share of a listener's events may indicate satisfaction or dissatisfaction.
FEATURE_PAGES = (
    "Like",
    "Dislike",
    "AddToList",
    "Advert",
    "Help",
    "Error",
    "Upgrade",
    "Downgrade",
)

# Pseudocount added to each listener's event total, so a new user's one click isn't a large share.
SHARE_PRIOR = 10
REGULARIZATION = 0.02


def build_listener_features(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build ``features`` from events before ``cutoff`` and the ``cancelled`` label from the rest.

    Returns one row per listener who was active before the cutoff and hadn't cancelled by then.
    """
    cutoff_ms = epoch_millis(cutoff)
    before_cutoff = f"ts < {cutoff_ms}"
    event_count = f"count_if({before_cutoff})"

    def log_days_since(millis: str) -> str:
        return f"coalesce(log1p(greatest({cutoff_ms} - double({millis}), 0) / {DAY_MS}), 0)"

    features = [
        f"log1p({event_count})",
        f"count_if({before_cutoff} AND level = 'paid') / ({event_count} + 1)",
        log_days_since(f"max(if({before_cutoff}, ts, NULL))"),
        log_days_since(f"min(if({before_cutoff}, registration, NULL))"),
        *(
            f"sqrt(count_if({before_cutoff} AND page = '{page}') / ({event_count} + {SHARE_PRIOR}))"
            for page in FEATURE_PAGES
        ),
    ]
    listeners = aggregate_by(
        filter_not_null(events, "userid", "ts"),
        ["userid"],
        at_risk=f"{event_count} > 0 AND NOT any({before_cutoff} AND page <=> 'CancelDone')",
        cancelled=f"any(NOT {before_cutoff} AND page <=> 'CancelDone')",
        features=f"array({', '.join(features)})",
    )
    return listeners.filter("at_risk").drop("at_risk")


def predict_churn_risk(
    events: DataFrame, cutoff: dt.date, holdout_modulus: int = 5
) -> DataFrame:
    """Return ``userid``, ``held_out``, ``cancelled`` and a churn ``risk`` (0 to 1) per listener.

    Listeners whose id is divisible by ``holdout_modulus`` form the holdout set for evaluation:
    they are scored but excluded from training. If the training set has only one class, every
    listener is assigned the training churn rate.
    """
    holdout_expr = f"userid % {holdout_modulus} = 0 AS held_out"
    listeners = materialize(
        build_listener_features(events, cutoff).selectExpr("*", holdout_expr)
    )
    output_columns = ["userid", "held_out", "cancelled"]
    churn_rate = (
        listeners.filter("NOT held_out").selectExpr("avg(double(cancelled))").first()[0]
        or 0.0
    )
    if churn_rate in (0.0, 1.0):
        return listeners.selectExpr(*output_columns, f"{churn_rate}D AS risk")

    examples = listeners.selectExpr("*", "double(cancelled) AS label")
    examples = examples.withColumn("features", array_to_vector("features"))
    estimator = LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
    model = estimator.fit(examples.filter("NOT held_out"))
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(examples).select(*output_columns, risk)
