"""Refreshes by date of arrival against a plain loop of batch refreshes, through stops and repeated deliveries."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wattline.plans.refresh import refresh_from_readings, refresh_history, refresh_history_hold_back
from wattline.schemas import HISTORY, READINGS
from wattline.streaming.arrivals import REPORT, ArrivalRefresh

KEY = ["series_id", "ts"]


def rows(df):
    return df.select("series_id", "ts", "value", "source").toPandas().sort_values(KEY).reset_index(drop=True)


def assert_equal(got, want):
    pd.testing.assert_frame_equal(rows(got), rows(want), rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """History and the smallest feed, its arrivals put on five dates, every one written as two files."""
    root = data_root("sf0.001")
    history, readings = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("history", "readings"))
    days = F.array(*[F.lit(d).cast("timestamp") for d in ("2025-01-03", "2025-01-04 06:00", "2025-01-06", "2025-01-20", "2025-03-01")])
    # Made-up arrivals: at the first of these dates that is not before the reading's own arrival.
    moved = readings.withColumn("received_at", F.coalesce(F.element_at(F.filter(days, lambda d: d >= F.col("received_at")), 1), F.element_at(days, -1)))
    folder = tmp_path_factory.mktemp("feed")
    moved = moved.withColumn("half", F.pmod(F.xxhash64("series_id", "ts"), F.lit(2))).persist()
    dates = [r[0] for r in moved.select("received_at").distinct().orderBy("received_at").collect()]
    for i, date in enumerate(dates):
        for half in (0, 1):
            moved.filter((F.col("received_at") == F.lit(date)) & (F.col("half") == half)).drop("half").coalesce(1).write.parquet(f"{folder}/{i}{half}")
    return history, moved.drop("half"), dates, folder


def loop(tables, hold_back):
    history, readings, dates, _ = tables
    for date in dates:
        now = F.lit(date).cast("timestamp")
        history = refresh_from_readings(history, readings.filter(F.col("received_at") <= now), now, hold_back).history.checkpoint()
    return history


@pytest.mark.parametrize("hold_back", [False, True])
def test_equals_a_plain_loop_also_after_a_stop_and_repeated_files(spark, tables, tmp_path, hold_back, monkeypatch):
    history, _, dates, folder = tables
    want = loop(tables, hold_back)
    job = lambda: ArrivalRefresh(spark, str(tmp_path / "state"), hold_back)
    job().begin(history)
    # Two dates and half of the third, one file a batch; the third date stays open.
    job().run(f"{folder}/{{00,01,10,11,20}}", str(tmp_path / "first"), max_files_per_trigger=1, close=False)
    assert job().history.last_run() == str(dates[1].date())
    with monkeypatch.context() as stopped:
        stopped.setattr("wattline.sources.ledger.Ledger._name", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(Exception):
            job().run(f"{folder}/*", str(tmp_path / "second"))
    # A new checkpoint delivers all files again, also those taken in before.
    job().run(f"{folder}/*", str(tmp_path / "third"))
    got = job().history.read("history", HISTORY)
    assert_equal(got, want)
    report = job().history.read(REPORT).agg(F.sum("inserted"), F.sum("held_back")).first()
    assert report[0] == got.count() - history.count() and (report[1] > 0) == hold_back
    job().run(f"{folder}/*", str(tmp_path / "fourth"))
    assert_equal(job().history.read("history", HISTORY), want)


@pytest.mark.parametrize("hold_back", [False, True])
def test_one_date_of_arrival_equals_one_refresh(spark, tmp_path, hold_back):
    root = data_root("sf0.001")
    readings, history = spark.read.schema(READINGS).parquet(f"{root}/readings.parquet"), spark.read.parquet(f"{root}/history.parquet")
    last = readings.agg(F.max("received_at")).first()[0]
    readings.withColumn("received_at", F.lit(last)).coalesce(1).write.parquet(str(tmp_path / "feed" / "all"))
    job = ArrivalRefresh(spark, str(tmp_path / "state"), hold_back)
    job.begin(history)
    job.run(str(tmp_path / "feed" / "*"), str(tmp_path / "checkpoint"))
    assert_equal(job.history.read("history", HISTORY), (refresh_history_hold_back if hold_back else refresh_history)(spark, root))
