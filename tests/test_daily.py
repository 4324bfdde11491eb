"""The daily run and the repair of history: results, second runs, stops and reports."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from wattline.plans import daily
from wattline.plans.refresh import refresh_from_readings
from wattline.schemas import HISTORY, PREDICTIONS, READINGS
from wattline.sources.tables import read_table

KEY = ["series_id", "ts"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(daily.repair_history, daily.REPAIR_HISTORY_SQL), (daily.daily_update, daily.DAILY_UPDATE_SQL),
                                     (daily.fill_forecast_bands, daily.FILL_FORECAST_BANDS_SQL)],
                         ids=["repair", "daily", "bands"])
def test_matches_equivalent_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), sql, data_root(scale), KEY)


@pytest.fixture()
def received(spark, root):
    return read_table(spark, root, "readings"), read_table(spark, root, "responses")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_second_repair_changes_nothing_and_the_first_tells_what_it_changed(spark, root, received, tmp_path):
    tables = daily.open_tables(spark, str(tmp_path), root)
    before = read_table(spark, root, "history").persist()
    assert daily.repair(tables, *received, run="first")
    after, changes = tables.read("history", HISTORY), tables.read("history_changes")
    assert before.join(after, KEY, "left_anti").isEmpty()
    told = changes.select(*KEY, "old_value", "value", "stored")
    found = after.alias("a").join(before.alias("b"), KEY, "left").filter(~F.col("a.value").eqNullSafe(F.col("b.value")))
    assert same(told, found.select(*KEY, "b.value", "a.value", F.col("b.source").isNotNull()))
    assert not daily.repair(tables, *received, run="second") and tables.last_run() == "first"


def test_repair_of_made_up_hours(spark, tmp_path):
    # Made-up values: hour 0 gets a correction, hour 1 is absent, hour 2 has too few values, hour 4 lies after the last stored one.
    quarter = lambda h, q: f"2024-05-01 {h:02d}:{15 * q:02d}:00"
    sent = [("a", quarter(h, q), float(10 * h + q), "2024-05-02 00:00:00") for h in (0, 1, 4) for q in range(4)]
    sent += [("a", quarter(0, 0), 100.0, "2024-05-03 00:00:00"), ("a", quarter(0, 0), 60.0, "2024-05-03 00:00:00"), ("a", quarter(0, 0), None, "2024-05-04 00:00:00")]
    sent += [("a", quarter(2, q), 5.0, "2024-05-02 00:00:00") for q in range(3)] + [("a", quarter(2, 3), float("nan"), "2024-05-02 00:00:00")]
    times = lambda df, *columns: df.withColumns({c: F.col(c).cast("timestamp") for c in columns})
    readings = times(spark.createDataFrame(sent, "series_id string, ts string, value double, received_at string"), "ts", "received_at")
    history = times(spark.createDataFrame([("a", quarter(0, 0), 1.0, "api"), ("a", quarter(2, 0), None, "api"), ("a", quarter(3, 0), 7.0, "api"), ("b", quarter(0, 0), 1.0, "legacy")],
                                          "series_id string, ts string, value double, source string"), "ts")
    tables = daily.open_tables(spark, str(tmp_path))
    tables.publish("begin", {"history": history})
    none = spark.createDataFrame([], "response_id long, series_id string, status int, body string, fetched_at timestamp")
    assert daily.repair(tables, readings, none)
    rows = {(r["series_id"], r["ts"].hour): (r["value"], r["source"]) for r in tables.read("history", HISTORY).collect()}
    assert rows == {("a", 0): ((60 + 1 + 2 + 3) / 4, "api"), ("a", 1): (11.5, "feed"), ("a", 2): (None, "api"), ("a", 3): (7.0, "api"), ("b", 0): (1.0, "legacy")}


def test_daily_run_is_one_unit_and_repeats_without_change(spark, root, received, tmp_path, monkeypatch):
    tables = daily.open_tables(spark, str(tmp_path), root)
    history, predictions = read_table(spark, root, "history"), read_table(spark, root, "predictions")
    with monkeypatch.context() as stopped:
        # All tables are written, but the run ends before it is published.
        stopped.setattr(daily.Ledger, "_name", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            daily.update(tables, *received)
    assert same(tables.read("history", HISTORY), history) and same(tables.read("predictions", PREDICTIONS), predictions)
    assert daily.update(tables, *received)
    report = tables.read("refresh_report").agg(F.sum("inserted")).first()[0]
    assert report == tables.read("history", HISTORY).count() - history.count() > 0
    assert tables.read("failed_responses").count() == received[1].filter("status <> 200").count()
    forecast = tables.read("predictions", PREDICTIONS).groupBy("prediction_date").count().orderBy(F.desc("prediction_date")).first()
    skipped = tables.read("forecast_skips")
    assert forecast["count"] == 48 * (history.select("series_id").distinct().count() - skipped.count()) and "reason" in skipped.columns
    last = tables.last_run()
    assert not daily.update(tables, *received) and tables.last_run() == last


def test_bands_are_added_once_and_change_nothing_else(spark, root, tmp_path):
    tables = daily.open_tables(spark, str(tmp_path), root)
    before = read_table(spark, root, "predictions")
    assert daily.fill_bands(tables, run="first")
    after, added = tables.read("predictions", PREDICTIONS), tables.read("added_bands")
    assert added.filter("q10 <= q90").count() == added.count() > 0
    assert same(before.join(added, KEY, "left_anti"), after.join(added, KEY, "left_anti"))
    assert same(before.drop("q10", "q90"), after.drop("q10", "q90"))
    assert not daily.fill_bands(tables, run="second") and tables.last_run() == "first"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_screening_matches_equivalent_sql(spark, scale):
    assert_same(daily.screen_readings(spark, data_root(scale)), daily.SCREEN_READINGS_SQL, data_root(scale), ["series_id", "kind", "start_ts"])


def test_false_values_are_kept_from_a_refresh(spark, tmp_path):
    # Made-up feed: a meter that sticks at 5 for two hours, one value in a wrong unit, sent twice and then corrected, and an outage.
    start = 1_714_521_600
    values = [*range(10, 30), *[5] * 8, *range(30, 50), 40_000, *range(50, 60)]
    sent = [("a", start + 900 * i + 86_400 * (i > 50), float(v), start) for i, v in enumerate(values)]
    slip = sent[48]
    sent += [slip, (*slip[:2], 40.0, start + 1), ("b", start, 40_000.0, start), ("b", start + 900, None, start)]
    readings = spark.createDataFrame(sent, "series_id string, ts long, value double, received_at long").select(
        "series_id", F.lit("Z01").alias("area_code"), F.timestamp_seconds("ts").alias("ts"), "value", F.timestamp_seconds("received_at").alias("received_at"))
    tables = daily.open_tables(spark, str(tmp_path))
    daily.screen(tables, readings)
    found = {(r["kind"], r["start_ts"].timestamp() - start, r["end_ts"].timestamp() - start, r["readings"]) for r in tables.read("incidents").collect()}
    assert found == {("stuck", 900 * 20, 900 * 27, 8), ("slip", 900 * 48, 900 * 48, 1), ("outage", 900 * 50, 900 * 51 + 86_400, 0)}
    bad, good = tables.read("quarantined_readings"), tables.read("readings", READINGS)
    assert {tuple(r["kinds"]): r["count"] for r in bad.groupBy("kinds").count().collect()} == {("stuck",): 8, ("slip",): 2}
    assert same(good.unionByName(bad.select(*good.columns)), readings)
    history = tables.spark.createDataFrame([], HISTORY)
    assert refresh_from_readings(history, good, F.lit("2024-06-01").cast("timestamp")).inserted.agg(F.max("value")).first()[0] < 100
    daily.screen(tables, readings.filter("value < 30 and value != 5"))
    assert tables.parts("quarantined_readings") == []
