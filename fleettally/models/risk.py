"""Predict from sender documents which windows the stream is likely to get wrong."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    unix_millis,
)

from fleettally.functions.times import (
    FIVE_SECONDS,
    HOUR_MS,
    MINUTE_MS,
    TumblingWindows,
    utc_date,
)
from fleettally.functions.values import zero_if_null
from fleettally.operators.diagnostics import get_expected_windows
from fleettally.operators.documents import KINDS, DOCUMENT_WINDOW_KEY
from fleettally.sources.scratch import materialize

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 200
_MAX_LOG_ODDS = 15.0


def _feature_columns() -> list[Column]:
    """Return low-cardinality window features that do not depend on the stream's output."""
    device_time_sum = col("m1_devicetime")
    send_time_sum = col("m1_sendtime")
    write_lag_ms = unix_millis("stored_devicetime") - unix_millis("window_end")
    features = [
        lit(1),
        # Late readings are missing from the send-time window, or are added to a later one.
        send_time_sum.isNull(),
        send_time_sum < device_time_sum,
        send_time_sum > device_time_sum,
        # A window label far from the write time suggests that the sender uses local time.
        write_lag_ms < -20 * MINUTE_MS,
        write_lag_ms > 4 * HOUR_MS,
        # The more messages a window has, the more likely one is lost or assigned to another window.
        floor(log2(F.abs(device_time_sum.cast("double")) + 1)) / 2 - 3,
    ]
    return [zero_if_null(feature.cast("double")) for feature in features]


def predict_exceptions(
    documents: DataFrame, holdout_days: int = 3, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Predict the ``risk`` of each expected window on the latest dates, training on earlier dates.

    The model is a logistic regression. Spark counts windows and exceptions per feature
    combination (at most 768), and the weights are fitted to those counts on the driver.
    """
    features = _feature_columns()
    expected = materialize(
        get_expected_windows(documents, KINDS, windows).select(
            *DOCUMENT_WINDOW_KEY,
            "is_exception",
            utc_date("window_end").alias("date"),
            array(features).alias("features"),
        )
    )
    holdout_dates = (
        expected.select("date").distinct().orderBy(desc("date")).take(holdout_days)
    )
    is_holdout = col("date").isin([row.date for row in holdout_dates])

    counts = (
        expected.filter(~is_holdout)
        .groupBy("features")
        .agg(count("*").alias("windows"), count_if("is_exception").alias("exceptions"))
        .collect()
    )
    training_data = np.array(
        sorted([*row.features, row.windows, row.exceptions] for row in counts)
    )
    training_data = training_data.reshape(-1, len(features) + 2)
    weights = _fit_logistic(
        training_data[:, :-2], training_data[:, -2], training_data[:, -1]
    )

    log_odds = sum(
        col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    clipped_log_odds = greatest(
        least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)
    )
    risk = 1 / (1 + exp(-clipped_log_odds))
    return expected.filter(is_holdout).select(
        *DOCUMENT_WINDOW_KEY, "is_exception", risk.alias("risk")
    )


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit ridge-penalized logistic weights by Newton's method, damping steps to prevent divergence."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (successes - trials * probability) - _RIDGE_PENALTY * weights
        )
        hessian = (features.T * trials * probability * (1 - probability)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights
