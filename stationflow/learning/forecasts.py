"""Forecast temperature and precipitation a few hours ahead.

To avoid leakage, features only use data up to the issue hour, and training only uses samples whose
label was known before the split. Both models are linear, so MLlib fits them in closed form.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, greatest, lit, log1p

from stationflow.functions.clock import (
    HOURS_PER_DAY,
    hour_of_day,
    epoch_hour_to_timestamp,
    timestamp_literal,
)
from stationflow.functions.numbers import clip, null_if_implausible, is_plausible
from stationflow.operators.series import hourly_readings, value_at_hour_offset
from stationflow.session import checkpoint

STANDARD_PRESSURE_HPA = 1013.25

# Lookback period for a station's hour-of-day baseline.
_BASELINE_DAYS = 7

# Larger changes within a few hours are sensor spikes and would distort a least-squares fit.
_MAX_CHANGE_C = 8

# A small ridge penalty keeps the fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression of `label` on `features` and return the prediction expression.

    The prediction is 0 if the training set is empty.
    """
    if train_df.isEmpty():
        return lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        labelCol=label, solver="normal", regParam=_RIDGE_PENALTY
    ).fit(vectors)
    terms = (
        float(weight) * col(name) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _split(
    samples: DataFrame, split_at: datetime, lead_hours: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training samples (label known by `split_at`) and test samples (issued since)."""
    hour = col("hour")
    return (
        samples.filter(
            epoch_hour_to_timestamp(hour + lead_hours + 1)
            <= timestamp_literal(split_at)
        ),
        samples.filter(epoch_hour_to_timestamp(hour) >= timestamp_literal(split_at)),
    )


def temperature_forecast(
    observations: DataFrame, split_at: datetime, lead_hours: int = 3
) -> DataFrame:
    """Forecast temperature for each plausible reading from `split_at` on, training on earlier data.

    The model predicts the temperature change using the station's average change at this hour of
    the day, its deviation from baseline, and its recent trend.
    """
    current_temp = col("temp_c")
    readings = (
        hourly_readings(observations, "temp_c")
        .filter(is_plausible("temp_c"))
        .withColumns(
            {
                "actual_c": value_at_hour_offset(current_temp, lead_hours),
                "rise_1h": current_temp - value_at_hour_offset(current_temp, -1),
                "rise_3h": current_temp - value_at_hour_offset(current_temp, -3),
            }
        )
        .withColumn(
            "change",
            clip(col("actual_c") - current_temp, -_MAX_CHANGE_C, _MAX_CHANGE_C),
        )
    )
    baseline_window = (
        Window.partitionBy("station_id", hour_of_day(col("hour")))
        .orderBy("hour")
        .rangeBetween(-_BASELINE_DAYS * HOURS_PER_DAY, -lead_hours)
    )
    derived = {
        "usual_change": avg("change").over(baseline_window),
        "above_usual": current_temp - avg(current_temp).over(baseline_window),
        "unusual_rise": col("rise_3h") - avg("rise_3h").over(baseline_window),
    }
    features = ["rise_1h", "rise_3h", *derived]
    samples = checkpoint(
        readings.withColumns(derived).dropna(subset="actual_c").fillna(0, features)
    )

    train_df, test_df = _split(samples, split_at, lead_hours)
    return test_df.select(
        "station_id",
        epoch_hour_to_timestamp(col("hour")).alias("issue_hour"),
        current_temp.alias("current_c"),
        "actual_c",
        (current_temp + fit_linear(train_df, features, "change")).alias("predicted_c"),
    )


def rain_nowcast(
    observations: DataFrame, split_at: datetime, lead_hours: int = 3
) -> DataFrame:
    """Predict precipitation probability for readings from `split_at` on, training on earlier data.

    The model adjusts a persistence forecast using rainfall, cloud cover, pressure and their
    trends. Least squares on a binary outcome minimises the Brier score directly.
    """
    readings = hourly_readings(
        observations, "precipmm", "cloud_cover", "pressure"
    ).select(
        "station_id",
        "hour",
        (col("precipmm") > 0).cast("int").alias("wet"),
        log1p(null_if_implausible("precipmm")).alias("amount"),
        (null_if_implausible("cloud_cover") / 100 - 0.5).alias("cloud"),
        (null_if_implausible("pressure") - STANDARD_PRESSURE_HPA).alias("pressure"),
    )
    trends = {
        f"{name}_{lag}h": col(name) - value_at_hour_offset(name, -lag)
        for name in ("amount", "cloud", "pressure")
        for lag in (1, 3)
    }
    derived = {"overcast": greatest(col("cloud") - 0.2, lit(0.0)), **trends}
    features = ["wet", "amount", "cloud", "pressure", *derived]
    samples = checkpoint(
        readings.withColumns(
            {"wet_later": value_at_hour_offset("wet", lead_hours), **derived}
        )
        .withColumn("change", col("wet_later") - col("wet"))
        .dropna(subset="change")
        .fillna(0, features)
    )

    train_df, test_df = _split(samples, split_at, lead_hours)
    return test_df.select(
        "station_id",
        epoch_hour_to_timestamp(col("hour")).alias("issue_hour"),
        (col("wet") == 1).alias("wet_now"),
        (col("wet_later") == 1).alias("wet_later"),
        clip(col("wet") + fit_linear(train_df, features, "change"), 0.0, 1.0).alias(
            "probability"
        ),
    )
