"""Tree models on a small synthetic seasonal series, with few trees to stay quick."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattline.operators import features as feat
from wattline.operators import trees


@pytest.fixture(scope="module")
def split(spark):
    start = dt.datetime(2024, 11, 1)
    rows = []
    for sid, scale in (("a", 100.0), ("b", 40.0)):
        for h in range(24 * 90):
            ts = start + dt.timedelta(hours=h)
            rows.append((sid, ts, scale * (2 + math.sin(2 * math.pi * h / 24) + 0.3 * math.sin(2 * math.pi * h / 168)), "feed"))
    history = spark.createDataFrame(rows, "series_id string, ts timestamp, value double, source string")
    return feat.time_split(feat.build_features(history)).cache()


def test_fit_beats_the_mean_and_round_trips(spark, split, tmp_path):
    train = split.filter(F.col("part") == "train")
    test = split.filter(F.col("part") == "test")
    params = trees.GBTParams(n_estimators=5, learning_rate=0.5, max_depth=4)
    model = trees.fit(train, params)
    scored = trees.score(model, test, "m").toPandas()
    assert len(scored) == test.count() and scored["prediction"].notna().all()
    mean = train.agg(F.avg("value")).first()[0]
    assert (scored["prediction"] - scored["value"]).abs().mean() < (scored["value"] - mean).abs().mean()
    trees.save(spark, model, params, str(tmp_path / "m"))
    reloaded, p2 = trees.load(spark.newSession(), str(tmp_path / "m"))
    assert p2 == params
    again = trees.score(reloaded, test, "m").toPandas()
    assert (again.sort_values(["series_id", "ts"])["prediction"].values ==
            scored.sort_values(["series_id", "ts"])["prediction"].values).all()


def test_tuning_rows_obey_the_space(spark, split):
    train = split.filter(F.col("part") == "train")
    folds = feat.expanding_folds(train.select("series_id", "ts"), 2)
    space = {**trees.SEARCH_SPACE, "n_estimators": (2, 3, "int")}
    table, best = trees.tune(spark, train, folds, space, n_trials=2, n_splits=2, parallelism=2)
    pdf = table.toPandas()
    assert len(pdf) == 2 and pdf["best"].sum() == 1
    assert pdf["learning_rate"].between(0.01, 0.2).all() and pdf["max_depth"].between(3, 8).all()
    assert pdf.loc[pdf["best"], "objective"].iloc[0] == pdf["objective"].min()


def test_early_stopping_uses_at_most_the_drawn_trees(spark, split):
    train = split.filter(F.col("part") == "train")
    folds = feat.expanding_folds(train.select("series_id", "ts"), 2)
    space = {**trees.EARLY_STOPPING_SPACE, "n_estimators": (3, 4, "int")}
    table, _ = trees.tune(spark, train, folds, space, n_trials=1, n_splits=2, early_stopping=True)
    pdf = table.toPandas()
    assert (pdf["trees_used"] <= pdf["n_estimators"]).all()


def test_tree_jobs_on_stored_history(spark, root):
    from wattline.plans import trees as jobs

    few = trees.GBTParams(n_estimators=3, learning_rate=0.3, max_depth=3)
    fit = jobs.fit_gbt_baseline(spark, root, few).first()
    assert fit.n_trees == 3 and fit.n_train > 0 and math.isfinite(fit.train_mae)
    train = jobs.split_features(spark, root).filter(F.col("part") == "train")
    mean = train.agg(F.avg("value")).first()[0]
    spread = train.agg(F.avg(F.abs(F.col("value") - F.lit(mean)))).first()[0]
    assert fit.train_mae < spread
    legacy = {r.model_name: r for r in jobs.legacy_gbt_experiment(spark, root, params=few).collect()}
    assert set(legacy) == {"gbt_baseline", "seasonal_naive"}
    assert legacy["gbt_baseline"].gain == 0 and legacy["gbt_baseline"].n_test == legacy["seasonal_naive"].n_test
    trip = jobs.model_roundtrip(spark, root, few).toPandas()
    assert len(trip) == legacy["gbt_baseline"].n_test and (trip["before"] == trip["after"]).all()
    scored = jobs.score_models(spark, root, few)
    assert scored.groupBy("model_name", "series_id", "ts").count().filter("count > 1").count() == 0
    assert scored.filter("model_name = 'gbt_baseline'").count() == legacy["gbt_baseline"].n_test
