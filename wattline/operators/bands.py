"""Forecast bands from a series' own earlier errors, as they were known when the forecast was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.columns import nan_to_null

DAYS_BACK = 30
LEAST_ERRORS = 24


def error_bands(predictions: DataFrame, history: DataFrame, days: int = DAYS_BACK, least: int = LEAST_ERRORS) -> DataFrame:
    """``series_id, ts, q10, q90`` for every forecast that lacks a bound and has at least ``least`` past errors.

    The errors of a run are those of forecasts made earlier, for hours from ``days`` days to one hour before it. Runs and errors meet by
    series and day, so a run is compared with the hours of its own month only, however long the series.
    """
    rows = predictions.select("series_id", "ts", "prediction_date", *[nan_to_null(c).alias(c) for c in ("predicted_value", "q10", "q90")])
    actual = history.select("series_id", "ts", nan_to_null("value").alias("actual"))
    errors = rows.join(actual, ["series_id", "ts"]).select(
        "series_id", "ts", F.to_date("ts").alias("day"), F.col("prediction_date").alias("made"), (F.col("actual") - F.col("predicted_value")).alias("error"),
    ).filter("error is not null")
    lacking = rows.filter("predicted_value is not null and (q10 is null or q90 is null)")
    runs = lacking.select("series_id", "prediction_date").distinct().withColumn("first", F.col("prediction_date") - F.make_dt_interval(F.lit(days)))
    near = runs.withColumn("day", F.explode(F.sequence(F.to_date("first"), F.to_date("prediction_date")))).join(errors, ["series_id", "day"])
    past = near.filter("made < prediction_date and ts >= first and ts <= prediction_date - interval 1 hour")
    spread = past.groupBy("series_id", "prediction_date").agg(
        F.count("*").alias("n"), F.percentile("error", F.array(F.lit(0.1), F.lit(0.9))).alias("q")).filter(F.col("n") >= least)
    return lacking.join(spread, ["series_id", "prediction_date"]).select(
        "series_id", "ts", (F.col("predicted_value") + F.col("q")[0]).alias("q10"), (F.col("predicted_value") + F.col("q")[1]).alias("q90"))
