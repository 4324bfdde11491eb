"""Streaming forecast scores against the same question in SQL, whatever the order in which readings arrive."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from wattline.sources.tables import read_table
from wattline.streaming.monitor import MONITOR_FORECASTS_SQL, SCORES, monitor_forecasts, monitor_forecasts_stream

KEY = ["series_id", "day"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, scale):
    assert_same(monitor_forecasts_stream(spark, data_root(scale)), MONITOR_FORECASTS_SQL, data_root(scale), KEY)


@pytest.mark.parametrize("order", ["unix_micros(received_at)", "-unix_micros(received_at)", "xxhash64(ts, value)"], ids=["arrival", "reversed", "mixed"])
def test_any_order_of_arrival_and_a_stop_give_the_same_scores(spark, tmp_path, order):
    root = data_root("sf0.001")
    readings, predictions = read_table(spark, root, "readings"), read_table(spark, root, "predictions")
    dealt = readings.withColumn("k", F.ntile(3).over(Window.orderBy(F.expr(order), "series_id", "ts")))
    for k in (1, 2, 3):
        dealt.filter(F.col("k") == k).drop("k").coalesce(1).write.parquet(str(tmp_path / "feed" / str(k)))
        if k != 2:  # stops after the first part, goes on with the others
            scores = monitor_forecasts(spark, str(tmp_path / "feed" / "*"), predictions, str(tmp_path / "state"), max_files_per_trigger=1)
    assert_same(scores.read("scores", SCORES), MONITOR_FORECASTS_SQL, root, KEY)
