"""Declared schemas of the stored tables, so no job infers types on read."""

from pyspark.sql import types as T

SERIES = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("backfill_from", T.TimestampType()),
    T.StructField("backfill_to", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("slice_start", T.TimestampType()),
    T.StructField("slice_end", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

HISTORY = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("predicted_value", T.DoubleType()),
    T.StructField("q10", T.DoubleType()),
    T.StructField("q90", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("prediction_date", T.TimestampType()),
])

INCOMING_FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("predicted_value", T.DoubleType()),
    T.StructField("q10", T.DoubleType()),
    T.StructField("q50", T.DoubleType()),
    T.StructField("q90", T.DoubleType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("horizon", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("prediction_date", T.TimestampType()),
])

PERIODS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
])

TABLES = {
    "series": SERIES,
    "responses": RESPONSES,
    "readings": READINGS,
    "history": HISTORY,
    "predictions": PREDICTIONS,
    "incoming_forecasts": INCOMING_FORECASTS,
    "periods": PERIODS,
}

# The body of one landed API response.
PAYLOAD = T.StructType([
    T.StructField("short_term", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("values", T.ArrayType(T.StructType([
            T.StructField("start_date", T.StringType()),
            T.StructField("end_date", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]))),
    ]))),
])
