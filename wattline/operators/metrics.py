"""Forecast scores: pairing forecasts with actuals, MAPE, MAE and model leaderboards.

MAPE divides by the signed actual, so negative actuals (net load) give negative terms;
zero actuals cannot be scored and are counted apart. Results are rounded to 2 decimals
with halves to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.columns import percent_error_mean
from wattline.operators.windows import range_join

BASELINE_MODEL = "seasonal-naive"


def align(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Each stored forecast next to the stored actual of the same series and hour."""
    actuals = history.select("series_id", "ts", F.col("value").alias("actual"))
    return predictions.select(
        "series_id", "ts", "predicted_value", "q10", "q90", "model_name", "prediction_date"
    ).join(actuals, ["series_id", "ts"])


def scored_pairs(aligned: DataFrame) -> DataFrame:
    """Aligned rows where both the forecast and the actual are known."""
    return aligned.filter(F.col("predicted_value").isNotNull() & F.col("actual").isNotNull())


def mape_columns(pred: str = "predicted_value", actual: str = "actual"):
    nonzero = F.col(actual) != 0
    return [
        F.count_if(nonzero).alias("matched"),
        F.count_if(~nonzero).alias("zero_actuals"),
        percent_error_mean(F.when(nonzero, F.col(pred)), F.when(nonzero, F.col(actual))).alias("mape"),
    ]


def mape_by_model(aligned: DataFrame) -> DataFrame:
    return scored_pairs(aligned).groupBy("model_name").agg(*mape_columns())


def mae_by_model(aligned: DataFrame) -> DataFrame:
    return scored_pairs(aligned).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_value") - F.col("actual"))).alias("mae"),
    )


def leaderboard(maes: DataFrame, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Models ranked by MAE, with gain over the baseline model in units and percent.

    ``maes`` has one row per model, so the unpartitioned window below sees a handful of
    rows; it is never applied to per-row data.
    """
    everyone = Window.partitionBy(F.lit(0))
    base = F.max(F.when(F.col("model_name") == baseline, F.col("mae"))).over(everyone)
    ranked = maes.select(
        "model_name", "mae", base.alias("_base"),
        F.rank().over(everyone.orderBy("mae")).cast("int").alias("rank"),
    )
    gain = F.col("_base") - F.col("mae")
    return ranked.select(
        "model_name", "mae", gain.alias("gain"),
        F.try_divide(gain * 100.0, F.when(F.col("_base") != 0, F.col("_base"))).alias("gain_pct"),
        "rank",
    )


def dashboard_summary(history: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per stored series: rows, last hour, and forecast MAPE against stored actuals.

    Forecast keys are unique, so a left join keeps each stored row once and one grouped
    aggregate yields every number.
    """
    preds = predictions.select("series_id", "ts", "predicted_value")
    joined = history.select("series_id", "ts", F.col("value").alias("actual")).join(
        preds, ["series_id", "ts"], "left"
    )
    pair = F.col("predicted_value").isNotNull() & F.col("actual").isNotNull()
    scored = pair & (F.col("actual") != 0)
    return joined.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("ts").alias("last_ts"),
        F.count_if(scored).alias("matched"),
        F.count_if(pair & (F.col("actual") == 0)).alias("zero_actuals"),
        percent_error_mean(F.when(scored, F.col("predicted_value")), F.when(scored, F.col("actual"))).alias("mape"),
    )


def period_mape(history: DataFrame, predictions: DataFrame, periods: DataFrame) -> DataFrame:
    """MAPE per stored series and named period, every combination present.

    Scored pairs meet the periods through a range join; the full series-by-period frame
    comes from the distinct series and the periods, however many there are.
    """
    pairs = scored_pairs(align(predictions, history)).filter(F.col("actual") != 0)
    per = range_join(pairs, periods.select("period", "start_ts", "end_ts"), "start_ts", "end_ts", True)
    scores = per.groupBy("series_id", "period").agg(
        F.count(F.lit(1)).alias("matched"),
        percent_error_mean(F.col("predicted_value"), F.col("actual")).alias("mape"),
    )
    frame = history.select("series_id").distinct().crossJoin(periods.select("period"))
    return frame.join(scores, ["series_id", "period"], "left").select(
        "series_id", "period", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"), "mape"
    )
