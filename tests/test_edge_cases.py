"""Hand-derived cases for the cleaning, loading, feature and scoring rules.

Every input is made up for the test. Each case runs beside a second series with other
values, which must not change the first series' result.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattline.functions import calendar as cal
from wattline.operators import features as feat
from wattline.operators import forecast as fc
from wattline.operators import grid, hourly, metrics, windows
from wattline.plans import refresh as rf
from wattline.sources import slices

T0 = dt.datetime(2024, 3, 4, 10, 0)


def frame(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    for c, t in df.dtypes:
        if c in ("ts", "received_at", "start_ts", "end_ts", "prediction_date", "backfill_from", "backfill_to"):
            df = df.withColumn(c, F.col(c).cast("timestamp"))
    return df


def stamp(h=0, m=0):
    return (T0 + dt.timedelta(hours=h, minutes=m)).strftime("%Y-%m-%d %H:%M:%S")


def rows_of(df, order=("series_id", "ts")):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.mark.parametrize("minutes,values,expected", [
    ((0, 15, 30, 45), (10, 20, 30, 40), 25.0),
    ((0, 15, 30), (10, 20, 30), None),
    ((0, 0, 15, 30), (10, 10, 20, 40), 20.0),
    ((0, 15, 30, 45), (10, None, 20, 60), 30.0),
    ((15, 15, 30, 45), (10, 10, 10, 10), "absent"),
])
def test_hourly_completeness_rule(spark, minutes, values, expected):
    rows = [("a", stamp(0, m), None if v is None else float(v)) for m, v in zip(minutes, values)]
    rows += [("b", stamp(0, m), 1000.0) for m in (0, 15, 30, 45)]
    out = hourly.hourly_mean(frame(spark, rows, "series_id string, ts string, value double"))
    got = {r.series_id: r.value for r in out.collect()}
    assert got["b"] == 1000.0
    if expected == "absent":
        assert "a" not in got
    else:
        assert got["a"] == expected


def test_nan_is_missing(spark):
    rows = [("a", stamp(0, m), v) for m, v in zip((0, 15, 30, 45), (10.0, float("nan"), 20.0, 60.0))]
    out = hourly.hourly_mean(frame(spark, rows, "series_id string, ts string, value double"))
    assert out.first().value == 30.0 and out.first().n == 4


def test_slices_cover_the_range(spark):
    series = frame(spark, [("a", "2020-01-01 00:00:00", "2021-01-01 00:00:00"),
                           ("b", "2021-01-01 00:00:00", "2020-01-01 00:00:00")],
                   "series_id string, backfill_from string, backfill_to string")
    out = rows_of(slices.time_slices(series, F.lit(None).cast("timestamp")), ("series_id", "slice_no"))
    assert [(r[1], r[2].date(), r[3].date()) for r in out] == [
        (0, dt.date(2020, 1, 1), dt.date(2020, 6, 29)),
        (1, dt.date(2020, 6, 29), dt.date(2020, 12, 26)),
        (2, dt.date(2020, 12, 26), dt.date(2021, 1, 1)),
    ]


def test_request_query_escapes_only_the_plus(spark):
    df = frame(spark, [("2024-01-01 00:00:00", "2024-06-29 00:00:00")], "ts string, end_ts string")
    df = df.withColumn("end_ts", F.col("end_ts").cast("timestamp"))
    q = df.select(slices.request_query(F.lit("REALISED"), F.col("ts"), F.col("end_ts"))).first()[0]
    assert q == "type=REALISED&start_date=2024-01-01T02:00:00%2B02:00&end_date=2024-06-29T02:00:00%2B02:00"


def test_local_hours_around_clock_changes(spark):
    df = frame(spark, [("a", "2024-03-31 00:00:00"), ("a", "2024-03-31 01:00:00"),
                       ("a", "2024-10-27 00:00:00"), ("a", "2024-10-27 01:00:00")], "series_id string, ts string")
    parts = cal.calendar_parts("ts")
    assert [r[0] for r in df.orderBy("ts").select(parts["hour"]).collect()] == [1, 3, 2, 2]


def test_interpolation_and_weekly_fill(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    rows = [("a", stamp(i), v) for i, v in enumerate(vals)] + [("b", stamp(i), 5.0) for i in range(6)]
    df = frame(spark, rows, "series_id string, ts string, value double")
    got = [r.value for r in grid.interpolate(df).filter("series_id = 'a'").orderBy("ts").collect()]
    assert got == [None, 10.0, 20.0, 30.0, 40.0, 40.0]
    rows = [("a", stamp(i), v) for i, v in enumerate([1.0, 2.0, None, 4.0, None, 6.0])]
    clean = grid.clean_series(frame(spark, rows + [("b", stamp(0), 9.0)], "series_id string, ts string, value double"),
                              period=2).filter("series_id = 'a'").orderBy("ts").collect()
    assert [r.value for r in clean] == [1.0, 2.0, 1.0, 4.0, 5.0, 6.0]
    assert [r.fill_method for r in clean] == ["observed", "observed", "seasonal", "observed", "linear", "observed"]


def test_refresh_cut_is_midnight_the_day_before(spark):
    df = frame(spark, [("2024-01-10 13:00:00",)], "ts string")
    assert df.select(rf.refresh_cut(F.col("ts"))).first()[0] == dt.datetime(2024, 1, 9)


def _readings(spark, rows):
    return frame(spark, rows, "series_id string, ts string, value double")


def test_unfinished_last_hour_is_stored_once_unless_held_back(spark):
    empty = frame(spark, [], "series_id string, ts string, value double, source string")
    first = [("a", stamp(0, m), v) for m, v in zip((0, 15, 30, 45), (10.0, 20.0, 30.0, 40.0))]
    first += [("a", stamp(1, 0), 100.0), ("a", stamp(1, 15), 100.0)]
    later = first + [("a", stamp(1, 30), 100.0), ("a", stamp(1, 45), 100.0)]
    now = F.lit(stamp(5)).cast("timestamp")
    run1 = rf.refresh_from_readings(empty, _readings(spark, first), now)
    assert [r.value for r in run1.history.orderBy("ts").collect()] == [25.0, 25.0]
    run2 = rf.refresh_from_readings(run1.history, _readings(spark, later), now)
    assert [r.value for r in run2.history.orderBy("ts").collect()] == [25.0, 25.0]
    held1 = rf.refresh_from_readings(empty, _readings(spark, first), now, hold_back=True)
    assert [r.value for r in held1.history.orderBy("ts").collect()] == [25.0]
    assert held1.report.first().held_back == 1
    held2 = rf.refresh_from_readings(held1.history, _readings(spark, later), now, hold_back=True)
    assert [r.value for r in held2.history.orderBy("ts").collect()] == [25.0, 100.0]


def _ramp(spark, n=400, other=True):
    rows = [("a", stamp(i), float(i), "feed") for i in range(n)]
    if other:
        rows += [("b", stamp(i), 1000.0 - i, "feed") for i in range(n)]
    return frame(spark, rows, "series_id string, ts string, value double, source string")


def test_lags_and_rolling_on_a_ramp(spark):
    g = grid.densify(_ramp(spark).select("series_id", "ts", "value"))
    r = feat.add_rolling(feat.add_lags(g)).filter("series_id = 'a'").filter(F.col("value") == 336).first()
    assert (r.lag_24, r.lag_48, r.lag_72, r.lag_168, r.lag_336) == (312.0, 288.0, 264.0, 168.0, 0.0)
    assert (r.rolling_24h, r.rolling_7d) == (323.5, 251.5)
    assert math.isclose(r.rolling_24h_std, math.sqrt(50))


def test_feature_rows_on_a_ramp(spark):
    out = feat.build_features(_ramp(spark)).filter("series_id = 'a'")
    assert out.count() == 64
    assert {(r.diff_24_48, r.diff_24_168) for r in out.collect()} == {(24.0, 144.0)}


def test_default_forecast_on_a_ramp(spark):
    history = _ramp(spark)
    rows, skipped = fc.seasonal_naive(history, fc.latest_anchors(history))
    a = rows.filter("series_id = 'a'").orderBy("step").collect()
    assert [r.predicted_value for r in a] == [float(v) for v in range(232, 280)]
    assert all(r.q10 == r.q50 == r.q90 for r in a)
    assert skipped.count() == 0


def test_forecast_skips_gapped_context(spark):
    gap = (F.col("series_id") == "a") & (F.col("ts") == F.lit(stamp(390)).cast("timestamp"))
    history = _ramp(spark).filter(~gap)
    rows, skipped = fc.seasonal_naive(history, fc.latest_anchors(history))
    assert rows.count() == 48 and {r.series_id for r in rows.collect()} == {"b"}
    assert [(r.series_id, r.present) for r in skipped.collect()] == [("a", 167)]


def test_holiday_calendars(spark):
    years = spark.createDataFrame([(2024,), (1997,)], "year int")
    cal_ = cal.holiday_calendar_for_years(years)
    d2024 = sorted(r.date for r in cal_.filter("year = 2024").collect())
    assert len(d2024) == 11
    assert {dt.date(2024, 4, 1), dt.date(2024, 5, 9), dt.date(2024, 5, 20)} <= set(d2024)
    assert cal_.filter("year = 1997").count() == 10
    flags = spark.createDataFrame([(d,) for d in d2024] + [(dt.date(2024, 4, 2),)], "d date")
    assert [r[0] for r in flags.select(cal.is_holiday("d")).collect()] == [1] * 11 + [0]


def test_split_cut_is_paris_midnight(spark):
    df = frame(spark, [("a", "2024-12-31 22:00:00"), ("a", "2024-12-31 23:00:00")], "series_id string, ts string")
    assert [r.part for r in feat.time_split(df).orderBy("ts").collect()] == ["train", "test"]


def test_folds_of_twenty_rows(spark):
    df = frame(spark, [("a", stamp(i)) for i in range(20)] + [("b", stamp(i)) for i in range(5)],
               "series_id string, ts string")
    out = feat.expanding_folds(df).toPandas()
    assert set(out["series_id"]) == {"a"}
    pos = {stamp(i): i for i in range(20)}
    for k in range(5):
        f = out[out["fold"] == k]
        val = sorted(pos[t.strftime("%Y-%m-%d %H:%M:%S")] for t in f[f["role"] == "validate"]["ts"])
        train = sorted(pos[t.strftime("%Y-%m-%d %H:%M:%S")] for t in f[f["role"] == "train"]["ts"])
        assert val == [5 + 3 * k, 6 + 3 * k, 7 + 3 * k] and train == list(range(5 + 3 * k))


def test_period_bounds_and_trailing_windows(spark):
    hist = frame(spark, [("a", "2025-06-30 00:00:00", 1.0), ("a", "2025-06-30 01:00:00", 2.0)],
                 "series_id string, ts string, value double")
    periods = frame(spark, [("p", "2025-06-01 00:00:00", "2025-06-30 00:00:00")], "period string, start_ts string, end_ts string")
    assert [r.value for r in windows.in_period(hist, periods).collect()] == [1.0]
    long = frame(spark, [("a", stamp(i), float(i)) for i in range(1000)] + [("b", stamp(i), 0.0) for i in range(10)],
                 "series_id string, ts string, value double")
    assert windows.trailing_duration(long).filter("series_id = 'a'").count() == 721
    tails = windows.tail_days(long).filter("series_id = 'a'")
    assert tails.filter("days = 30").count() == 720 and tails.filter("days = 90").count() == 1000


def test_mape_rules(spark):
    def mape(pairs):
        df = spark.createDataFrame([("m",) + p for p in pairs], "model_name string, predicted_value double, actual double")
        return metrics.mape_by_model(df).first()

    assert mape([(110.0, 100.0), (180.0, 200.0)]).mape == 10.0
    r = mape([(110.0, 100.0), (180.0, 200.0), (5.0, 0.0)])
    assert (r.mape, r.matched, r.zero_actuals) == (10.0, 2, 1)
    assert mape([(-90.0, -100.0)]).mape == -10.0
    assert mape([(5.0, 0.0)]).mape is None


def test_leaderboard_gain(spark):
    maes = spark.createDataFrame([("seasonal-naive", 1000.0), ("x", 900.0)], "model_name string, mae double")
    got = {r.model_name: (r.gain, r.gain_pct, r.rank) for r in metrics.leaderboard(maes).collect()}
    assert got == {"seasonal-naive": (0.0, 0.0, 2), "x": (100.0, 10.0, 1)}


def test_interval_band_outline(spark):
    preds = frame(spark, [("a", stamp(0), 1.0, 3.0), ("a", stamp(1), 2.0, 4.0), ("b", stamp(0), 7.0, 8.0)],
                  "series_id string, ts string, q10 double, q90 double")
    out = windows.interval_band(preds).filter("series_id = 'a'").orderBy("vertex").collect()
    assert [(r.ts.hour - T0.hour, r.bound) for r in out] == [(0, 3.0), (1, 4.0), (1, 2.0), (0, 1.0)]


def test_dedupe_keeps_first_delivered(spark):
    rows = [("a", "Z01", stamp(0), 5.0, stamp(1)), ("a", "Z01", stamp(0), 4.0, stamp(2)),
            ("a", "Z01", stamp(1), None, stamp(3)), ("a", "Z01", stamp(1), 7.0, stamp(3)),
            ("b", "Z02", stamp(0), 1.0, stamp(9))]
    df = frame(spark, rows, "series_id string, area_code string, ts string, value double, received_at string")
    out = hourly.dedupe_first_reading(df)
    assert [(r.series_id, r.value) for r in out.orderBy("series_id", "ts").collect()] == [("a", 5.0), ("a", 7.0), ("b", 1.0)]
    assert rows_of(hourly.dedupe_first_reading(out)) == rows_of(out)


def test_supplied_forecaster_skips_gapped_series(spark):
    gap = (F.col("series_id") == "a") & (F.col("ts") == F.lit(stamp(390)).cast("timestamp"))
    history = _ramp(spark).filter(~gap)
    contexts = windows.latest_rows(history.select("series_id", "ts", "value"), fc.CONTEXT)
    out = fc.supplied_forecast(contexts).collect()
    assert len(out) == 48 and {r.series_id for r in out} == {"b"}
    assert [r.predicted_value for r in sorted(out, key=lambda r: r.step)][:2] == [1000.0 - 232, 1000.0 - 233]


def test_command_line_names_resolve():
    from wattline.__main__ import resolve
    from wattline.plans.cleaning import clean_hourly_series
    from wattline.streaming.jobs import land_readings_stream

    assert resolve("cleaning.clean_hourly_series") is clean_hourly_series
    assert resolve("streaming.land_readings_stream") is land_readings_stream
    with pytest.raises(SystemExit):
        resolve("clean_hourly_series")


def test_split_does_not_follow_the_process_time_zone(spark, monkeypatch):
    import time

    from wattline.operators.features import split_instant

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        cut = spark.range(1).select(split_instant().cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert cut == "2024-12-31 23:00:00"


def test_every_series_meets_every_one_of_many_periods(spark):
    from pyspark.sql import functions as F

    from wattline.operators.metrics import period_mape

    ts = F.timestamp_seconds(F.lit(1_735_689_600))
    history = spark.range(2).select(F.col("id").cast("string").alias("series_id"), ts.alias("ts"), F.lit(1.0).alias("value"))
    absent = {c: F.lit(None).cast("double") for c in ("q10", "q90")} | {"model_name": F.lit("m"), "prediction_date": ts}
    predictions = history.withColumnRenamed("value", "predicted_value").withColumns(absent)
    periods = spark.range(10_001).select(F.col("id").cast("string").alias("period"), ts.alias("start_ts"), ts.alias("end_ts"))
    assert period_mape(history, predictions, periods).count() == 20_002


def test_each_supplied_forecaster_gets_its_own_model():
    from wattline.operators.forecast import _load_once

    assert [_load_once(str(i), lambda i=i: i) for i in (1, 2, 2)] == [1, 2, 2]
