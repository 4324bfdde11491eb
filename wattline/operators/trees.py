"""Boosted regression trees over the 19 features, with MLlib.

One model is fit across all series (rows from every series share the trees). Rolling
features read up to the previous hour, so a tree's error on test hours is a one-hour-ahead
score and is not comparable with a 48-hour forecast's.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators.features import FEATURES, TARGET

TRAIN_PARTITIONS = 16


@dataclass
class GBTParams:
    """Tree settings; the defaults are the baseline model's."""

    n_estimators: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 5
    seed: int = 42
    subsample: float = 1.0
    colsample: float = 1.0
    min_instances: int = 1
    num_leaves: int | None = None
    early_stopping: bool = False
    validation_tol: float = 0.01
    extra: dict = field(default_factory=dict)

    def depth(self) -> int:
        if self.num_leaves:
            return max(1, min(self.max_depth, math.ceil(math.log2(self.num_leaves))))
        return self.max_depth


def estimator(params: GBTParams, validation_col: str | None = None) -> Pipeline:
    """Assembler and boosted trees with squared error on the ordered features."""
    gbt = GBTRegressor(
        featuresCol="features_vec", labelCol="label", predictionCol="prediction",
        maxIter=params.n_estimators, stepSize=params.learning_rate, maxDepth=params.depth(),
        lossType="squared", seed=params.seed, subsamplingRate=params.subsample,
        featureSubsetStrategy="all" if params.colsample >= 1.0 else repr(float(params.colsample)),
        minInstancesPerNode=params.min_instances, checkpointInterval=10,
    )
    if validation_col:
        gbt = gbt.setValidationIndicatorCol(validation_col)
        gbt._set(validationTol=params.validation_tol)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features_vec")
    return Pipeline(stages=[assembler, gbt])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col(TARGET).cast("double"))


def arranged(df: DataFrame) -> DataFrame:
    """Training rows in a fixed layout: boosting samples by partition, so the same rows give the same trees anywhere."""
    return df.repartition(TRAIN_PARTITIONS, "series_id", "ts").sortWithinPartitions("series_id", "ts")


def fit(train: DataFrame, params: GBTParams = GBTParams(), validation_col: str | None = None) -> PipelineModel:
    return estimator(params, validation_col).fit(arranged(labelled(train)))


def trees_in(model: PipelineModel) -> int:
    return model.stages[-1].getNumTrees


def score(model: PipelineModel, rows: DataFrame, model_name: str) -> DataFrame:
    """``model_name, series_id, ts, value, prediction`` for every row."""
    return model.transform(labelled(rows)).select(
        F.lit(model_name).alias("model_name"), "series_id", "ts", "value", "prediction"
    )


def mae(scored: DataFrame) -> DataFrame:
    return scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("prediction") - F.col("value"))).alias("mae")
    )


def save(spark: SparkSession, model: PipelineModel, params: GBTParams, path: str) -> None:
    """The fitted pipeline under ``path/model`` and its parameters as JSON under ``path/params``."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(asdict(params)),)], "params string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/params")


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, GBTParams]:
    model = PipelineModel.load(f"{path}/model")
    raw = spark.read.text(f"{path}/params").first()[0]
    return model, GBTParams(**json.loads(raw))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/params/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---- random search over time-ordered folds -------------------------------------------

# Search ranges of the two tuned families: (low, high, scale).
SEARCH_SPACE = {
    "n_estimators": (300, 1500, "int"),
    "learning_rate": (0.01, 0.2, "log"),
    "max_depth": (3, 8, "int"),
    "subsample": (0.6, 1.0, "uniform"),
    "colsample": (0.5, 1.0, "uniform"),
    "min_child_weight": (1, 10, "int"),
    "reg_alpha": (1e-4, 10.0, "log"),
    "reg_lambda": (1e-4, 10.0, "log"),
}
EARLY_STOPPING_SPACE = {
    "n_estimators": (300, 1500, "int"),
    "learning_rate": (0.01, 0.2, "log"),
    "num_leaves": (20, 200, "int"),
    "max_depth": (3, 8, "int"),
    "subsample": (0.6, 1.0, "uniform"),
    "colsample": (0.5, 1.0, "uniform"),
    "min_child_samples": (5, 50, "int"),
    "reg_alpha": (1e-4, 10.0, "log"),
    "reg_lambda": (1e-4, 10.0, "log"),
}


def draw_trials(space: dict, n_trials: int, seed: int = 42) -> list[dict]:
    """Seeded random draws; integers inclusive, log-scaled ranges drawn in log space."""
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n_trials):
        t = {}
        for name, (lo, hi, scale) in space.items():
            if scale == "int":
                t[name] = int(rng.integers(lo, hi + 1))
            elif scale == "log":
                t[name] = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
            else:
                t[name] = float(rng.uniform(lo, hi))
        trials.append(t)
    return trials


def params_of(trial: dict, seed: int = 42, early_stopping: bool = False) -> GBTParams:
    """MLlib settings for a drawn trial. MLlib trees have no leaf-weight penalties, so
    ``reg_alpha`` and ``reg_lambda`` are recorded but cannot change the fit."""
    return GBTParams(
        n_estimators=trial["n_estimators"], learning_rate=trial["learning_rate"],
        max_depth=trial["max_depth"], seed=seed, subsample=trial["subsample"],
        colsample=trial["colsample"],
        min_instances=trial.get("min_child_weight", trial.get("min_child_samples", 1)),
        num_leaves=trial.get("num_leaves"), early_stopping=early_stopping,
        extra={k: trial[k] for k in ("reg_alpha", "reg_lambda") if k in trial},
    )


def fold_frames(rows: DataFrame, folds: DataFrame, fold: int) -> DataFrame:
    """Feature rows of one fold with ``role``."""
    f = folds.filter(F.col("fold") == fold).select("series_id", "ts", "role")
    return rows.join(f, ["series_id", "ts"])


def evaluate_trial(rows: DataFrame, folds: DataFrame, params: GBTParams, n_splits: int) -> tuple[float, float]:
    """Mean validation MAE over the folds, and mean trees used."""
    maes, used = [], []
    for k in range(n_splits):
        frame = fold_frames(rows, folds, k)
        if params.early_stopping:
            data = frame.withColumn("is_validation", F.col("role") == "validate")
            model = fit(data, params, validation_col="is_validation")
        else:
            model = fit(frame.filter(F.col("role") == "train"), params)
        val = score(model, frame.filter(F.col("role") == "validate"), "trial")
        maes.append(val.agg(F.avg(F.abs(F.col("prediction") - F.col("value")))).first()[0])
        used.append(trees_in(model))
    return float(np.mean(maes)), float(np.mean(used))


def tune(
    spark: SparkSession,
    rows: DataFrame,
    folds: DataFrame,
    space: dict = SEARCH_SPACE,
    n_trials: int = 50,
    n_splits: int = 5,
    seed: int = 42,
    early_stopping: bool = False,
    parallelism: int = 4,
) -> tuple[DataFrame, GBTParams]:
    """Seeded random search; each fit is a distributed MLlib job and up to ``parallelism``
    trials run at once. Returns one row per trial and the best trial's parameters."""
    rows = rows.persist()
    trials = draw_trials(space, n_trials, seed)

    def run(i_trial):
        i, trial = i_trial
        objective, used = evaluate_trial(rows, folds, params_of(trial, seed, early_stopping), n_splits)
        return {"trial": i, **trial, "trees_used": used, "objective": objective}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(trials)))
    best = min(results, key=lambda r: (r["objective"], r["trial"]))
    for r in results:
        r["best"] = r is best
    table = spark.createDataFrame(results)
    rows.unpersist()
    return table, params_of(trials[best["trial"]], seed, early_stopping)
