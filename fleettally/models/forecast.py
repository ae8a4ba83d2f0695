"""Forecast each sensor's next window mean with a fleet-wide autoregressive model."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lead, lit, sqrt

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.operators.series import compute_indexed_means
from fleettally.partitioning.blocks import OverlappingBlocks
from fleettally.schemas import SENSOR
from fleettally.sources.scratch import materialize


def forecast_next_window(
    log: DataFrame,
    order: int = 3,
    ridge: float = 1.0,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Predict each sensor's next mean m1 from its last ``order`` windows.

    The model is a ridge regression with an unpenalized intercept, trained on every window that
    has enough history. The forecast and RMSE are null if there is no such window.
    """
    blocks = OverlappingBlocks(SENSOR, "position", behind=order - 1, ahead=1)
    feature_cols = [f"back_{lag}" for lag in range(order)]
    shifted_cols = {
        name: F.lag("mean_m1", i).over(blocks.window)
        for i, name in enumerate(feature_cols)
    }
    shifted_cols["next"] = lead("mean_m1").over(blocks.window)
    means = materialize(
        blocks.gather(
            blocks.spread(compute_indexed_means(log, windows)).withColumns(shifted_cols)
        )
        .filter(col("position") >= order - 1)
        .select(*SENSOR, "wt", *shifted_cols)
    )

    training_data = means.filter(col("next").isNotNull())
    prediction = _fit_ridge(training_data, feature_cols, ridge)
    rmse = training_data.agg(sqrt(avg(F.pow(col("next") - prediction, 2)))).first()[0]
    return means.filter(col("next").isNull()).select(
        *SENSOR,
        col("wt").alias("last_wt"),
        prediction.alias("forecast_m1"),
        lit(rmse).cast("double").alias("training_rmse"),
    )


def _fit_ridge(
    training_data: DataFrame, feature_cols: list[str], ridge: float
) -> Column:
    """Fit a ridge regression from single-pass covariances and return its prediction expression."""
    columns = [*feature_cols, "next"]
    count, means, covariances = training_data.agg(
        F.count("*"),
        array([avg(name) for name in columns]),
        array([array([covar_pop(a, b) for b in columns]) for a in feature_cols]),
    ).first()
    if not count:
        return lit(None).cast("double")
    scatter = count * np.array(covariances)
    weights = np.linalg.solve(
        scatter[:, :-1] + ridge * np.eye(len(feature_cols)), scatter[:, -1]
    )
    terms = zip(feature_cols, means, weights.tolist())
    return sum(
        ((col(name) - mean) * weight for name, mean, weight in terms), lit(means[-1])
    )
