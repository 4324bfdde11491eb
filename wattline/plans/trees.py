"""Tree-model jobs: the baseline fit, the legacy hold-out experiment, tuning and scoring.

Fitted models live in a model store under the shared checkpoint folder, one folder per
content of history and model name, so a model is reloaded only for the data it was fit on.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators import features as feat
from wattline.operators import trees
from wattline.session import checkpoint_root, ensure_utc, work_dir
from wattline.sources.tables import read_table

log = logging.getLogger(__name__)

BASELINE = "gbt_baseline"
TUNED = "gbt_tuned"
TUNED_ES = "gbt_tuned_es"


def model_store(spark: SparkSession, root: str, name: str) -> str:
    """Where the model of this name for the present content of history lies."""
    history = read_table(spark, root, "history")
    content = history.agg(F.count("*"), F.sum(F.xxhash64("series_id", "ts", "value").cast("decimal(38,0)"))).first()
    digest = hashlib.sha1(f"{root.rstrip('/')} {content[0]} {content[1]}".encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/wattline/models/{digest}/{name}"


def split_features(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return feat.time_split(feat.build_features(read_table(spark, root, "history")))


def baseline_model(spark: SparkSession, root: str, params: trees.GBTParams = trees.GBTParams(), refit: bool = False):
    """The baseline model for ``root``: reloaded when stored for the same history, else fit on the train rows and saved."""
    path = model_store(spark, root, BASELINE)
    if not refit and trees.exists(spark, path):
        model, stored = trees.load(spark, path)
        if stored == params:
            return model, path
    train = split_features(spark, root).filter(F.col("part") == "train")
    model = trees.fit(train, params)
    trees.save(spark, model, params, path)
    return model, path


def fit_gbt_baseline(spark: SparkSession, root: str, params: trees.GBTParams = trees.GBTParams()) -> DataFrame:
    """Fit the baseline trees on all series' training rows and report the fit."""
    train = split_features(spark, root).filter(F.col("part") == "train")
    model, _ = baseline_model(spark, root, params, refit=True)
    scored = trees.score(model, train, BASELINE)
    return scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(F.abs(F.col("prediction") - F.col("value"))).alias("train_mae"),
    ).select("model_name", "n_train", F.lit(trees.trees_in(model)).cast("int").alias("n_trees"), "train_mae")


def legacy_gbt_experiment(
    spark: SparkSession, root: str, scored_path: str | None = None, params: trees.GBTParams = trees.GBTParams(),
) -> DataFrame:
    """Train on hours before 2025 (Paris time), score later hours, compare with last week."""
    rows = split_features(spark, root)
    train = rows.filter(F.col("part") == "train")
    test = rows.filter(F.col("part") == "test")
    if train.limit(1).count() == 0 or test.limit(1).count() == 0:
        log.warning("legacy_gbt_experiment: no train or no test rows; nothing to report")
        return spark.createDataFrame([], "model_name string, mae double, gain double, gain_pct double, n_test bigint")
    model, _ = baseline_model(spark, root, params)
    scored = trees.score(model, test, BASELINE)
    scored.write.mode("overwrite").parquet(scored_path or work_dir(spark, "legacy-scored"))
    gbt = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("value"))).alias("mae"), F.count(F.lit(1)).alias("n"))
    naive = test.agg(F.avg(F.abs(F.col("value") - F.col("lag_168"))).alias("mae"))
    both = gbt.select(F.lit(BASELINE).alias("model_name"), "mae", "n").unionByName(
        naive.select(F.lit("seasonal_naive").alias("model_name"), "mae", F.lit(None).cast("long").alias("n"))
    )
    # Two rows: the baseline's MAE and test count are spread to both with a window.
    pair = Window.partitionBy(F.lit(0))
    out = both.select(
        "model_name", "mae",
        F.max(F.when(F.col("model_name") == BASELINE, F.col("mae"))).over(pair).alias("_base"),
        F.max("n").over(pair).alias("_n"),
    )
    gain = F.col("_base") - F.col("mae")
    return out.select(
        "model_name", "mae", gain.alias("gain"),
        F.try_divide(gain * 100.0, F.when(F.col("_base") != 0, F.col("_base"))).alias("gain_pct"),
        F.col("_n").alias("n_test"),
    )


def model_roundtrip(spark: SparkSession, root: str, params: trees.GBTParams = trees.GBTParams()) -> DataFrame:
    """Save the baseline with its parameters, reload it in a new session, score with both."""
    model, _ = baseline_model(spark, root, params)
    folder = work_dir(spark, "model-roundtrip")
    trees.save(spark, model, params, folder)
    other = spark.newSession()
    reloaded, _ = trees.load(other, folder)
    test = split_features(spark, root).filter(F.col("part") == "test")
    before = trees.score(model, test, BASELINE).select("series_id", "ts", F.col("prediction").alias("before"))
    after = trees.score(reloaded, test, BASELINE).select("series_id", "ts", F.col("prediction").alias("after"))
    return before.join(after, ["series_id", "ts"])


def score_models(spark: SparkSession, root: str, params: trees.GBTParams = trees.GBTParams()) -> DataFrame:
    """Every stored tree model on every test row, as one long table."""
    test = split_features(spark, root).filter(F.col("part") == "test")
    baseline_model(spark, root, params)
    scored = None
    for name in (BASELINE, TUNED, TUNED_ES):
        path = model_store(spark, root, name)
        if not trees.exists(spark, path):
            continue
        model, _ = trees.load(spark, path)
        part = trees.score(model, test, name)
        scored = part if scored is None else scored.unionByName(part)
    return scored


def tune_gbt(
    spark: SparkSession, root: str, early_stopping: bool = False, n_trials: int = 50, n_splits: int = 5,
    parallelism: int = 4,
) -> DataFrame:
    """Random search over time-ordered folds, refit of the best trial, and its storage."""
    rows = split_features(spark, root)
    train = rows.filter(F.col("part") == "train")
    folds = feat.expanding_folds(train.select("series_id", "ts"), n_splits)
    space = trees.EARLY_STOPPING_SPACE if early_stopping else trees.SEARCH_SPACE
    table, best = trees.tune(spark, train, folds, space, n_trials, n_splits, early_stopping=early_stopping,
                             parallelism=parallelism)
    final = trees.fit(train, trees.GBTParams(**{**best.__dict__, "early_stopping": False}))
    trees.save(spark, final, best, model_store(spark, root, TUNED_ES if early_stopping else TUNED))
    return table


def tune_gbt_random_search(spark: SparkSession, root: str, n_trials: int = 50, n_splits: int = 5) -> DataFrame:
    table = tune_gbt(spark, root, False, n_trials, n_splits)
    return table.select(
        F.col("trial").cast("int"), F.col("n_estimators").cast("int"), "learning_rate",
        F.col("max_depth").cast("int"), "subsample", "colsample", F.col("min_child_weight").cast("int"),
        "reg_alpha", "reg_lambda", "objective", "best",
    )


def tune_gbt_early_stopping(spark: SparkSession, root: str, n_trials: int = 50, n_splits: int = 5) -> DataFrame:
    table = tune_gbt(spark, root, True, n_trials, n_splits)
    return table.select(
        F.col("trial").cast("int"), F.col("n_estimators").cast("int"), "learning_rate",
        F.col("num_leaves").cast("int"), F.col("max_depth").cast("int"), "subsample", "colsample",
        F.col("min_child_samples").cast("int"), "reg_alpha", "reg_lambda", "trees_used", "objective", "best",
    )
