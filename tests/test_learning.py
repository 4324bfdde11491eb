"""The forecaster learned from all series: its examples, its errors, its model folder and its forecasts."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import assert_same
from wattline.operators import linear_forecast as linear
from wattline.plans import daily, learning
from wattline.sources.tables import read_table

HISTORY_ROWS = "series_id string, ts timestamp, value double, source string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_examples_match_equivalent_sql_and_training_beats_last_week(spark, scale):
    scores = learning.train_global_forecaster(spark, data_root(scale)).persist()
    assert_same(scores.drop("mae"), learning.LAST_WEEK_ERRORS_SQL, data_root(scale), ["part", "step"])
    train = [r for r in scores.collect() if r.part == "train"]
    assert sum(r.n * r.mae for r in train) <= sum(r.n * r.naive_mae for r in train)
    assert all(r.mae <= r.naive_mae * (1 + 1e-9) for r in train)


def series(name, hours, value, start=dt.datetime(2024, 10, 1)):
    return [(name, start + dt.timedelta(hours=h), value(h), "feed") for h in range(hours)]


def test_learns_a_trend_that_last_week_misses_for_series_of_any_size(spark):
    def growing(size):
        return lambda h: size * (1 + h / 2_000 + 0.3 * math.sin(2 * math.pi * h / 24))

    rows = linear.examples(spark.createDataFrame(series("a", 1_500, growing(1.0)) + series("b", 1_500, growing(1e6)), HISTORY_ROWS))
    model = linear.fit(rows)
    found = linear.errors(rows, model).agg(F.avg(F.abs("error")), F.avg(F.abs("naive_error"))).first()
    assert found[0] < 0.1 * found[1]


def test_unusable_series_are_told_and_nothing_is_learned_from_them(spark, tmp_path):
    rows = series("short", 100, float) + series("zeros", 400, lambda h: 0.0) + series("null", 400, lambda h: None if h % 150 == 0 else 1.0)
    rows += series("nan", 400, lambda h: math.nan if h % 150 == 0 else 1.0)
    history = spark.createDataFrame(rows, HISTORY_ROWS)
    contexts, skipped = linear.latest_contexts(history)
    assert contexts.isEmpty()
    assert {r.series_id: r.reason for r in skipped.collect()} == {
        "short": "context is not 168 consecutive stored hours", "zeros": "context holds only zeros",
        "null": "context holds a NULL value", "nan": "context holds a NULL value"}
    tables = daily.open_tables(spark, str(tmp_path))
    for content in (history, history.limit(0)):
        tables.publish("begin", anew={"history": content})
        assert not learning.learn(tables)
    assert not tables.has("model_weights")


def test_a_stop_while_saving_leaves_the_old_model(spark, tmp_path):
    tables = daily.open_tables(spark, str(tmp_path))
    shape, none = (linear.HORIZON, len(linear.INPUTS)), np.zeros(linear.HORIZON)
    linear.LinearForecaster(np.ones(shape), none, none).save(tables, "first")
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        linear.LinearForecaster(np.zeros(shape), none, none).save(tables, "second", anew={"scores": broken})
    assert (linear.LinearForecaster.load(tables).weights == 1).all()
