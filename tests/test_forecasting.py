import pytest

from tests.oracle import assert_same
from wattline.plans import forecasting as f

CASES = [
    (f.forecast_seasonal_naive, f.FORECAST_SEASONAL_NAIVE_SQL, ["series_id", "step"]),
    (f.forecast_next_48h, f.FORECAST_NEXT_48H_SQL, ["series_id", "ts"]),
    (f.forecast_backtest, f.FORECAST_BACKTEST_SQL, ["series_id", "origin", "step"]),
    (f.backtest_mape_by_period, f.BACKTEST_MAPE_BY_PERIOD_SQL, ["series_id", "period"]),
    (f.apply_forecast_runs, f.APPLY_FORECAST_RUNS_SQL, ["series_id", "ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_equivalent_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), sql, root, key)


def test_supplied_forecaster_agrees_with_native(spark, root):
    native = f.forecast_seasonal_naive(spark, root).toPandas().sort_values(["series_id", "step"]).reset_index(drop=True)
    supplied = f.forecast_supplied_model(spark, root).toPandas().sort_values(["series_id", "step"]).reset_index(drop=True)
    assert len(native) == len(supplied) > 0
    assert (native["ts"].values == supplied["ts"].values).all()
    for c in ("predicted_value", "q10", "q50", "q90"):
        assert abs(native[c] - supplied[c]).max() < 1e-9
    assert (supplied["q10"] <= supplied["q50"]).all() and (supplied["q50"] <= supplied["q90"]).all()


def test_forecast_upsert_is_idempotent(spark, root):
    first = f.forecast_next_48h(spark, root)
    history = f.read_table(spark, root, "history")
    again = f.store.upsert(first, f.fc.prediction_rows(f.seasonal_naive_next(history).forecasts,
                                                        f.scalar_instant(history)))
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_forecast_rows_do_not_look_ahead(spark, root):
    from pyspark.sql import functions as F

    bt = f.forecast_backtest(spark, root)
    assert bt.filter(F.col("ts") - F.expr("INTERVAL 168 HOURS") > F.col("origin")).count() == 0


@pytest.mark.parametrize("job,sql,key", [
    (f.forecast_skipped_series, f.FORECAST_SKIPPED_SERIES_SQL, ["series_id"]),
    (f.forecast_run_quarantine, f.FORECAST_RUN_QUARANTINE_SQL, ["run_id", "series_id", "ts"]),
    (f.forecast_backtest_skips, f.FORECAST_BACKTEST_SKIPS_SQL, ["series_id", "origin"]),
], ids=["forecast_skipped_series", "forecast_run_quarantine", "forecast_backtest_skips"])
def test_reports_match_equivalent_sql(spark, job, sql, key):
    from tests.conftest import data_root

    for scale in ("sf0.01", "sf0.1"):
        assert_same(job(spark, data_root(scale)), sql, data_root(scale), key)


def test_upsert_rewrites_only_touched_months(spark, root, tmp_path):
    import os

    from wattline.sources.tables import write_partitioned

    table = str(tmp_path / "predictions")
    write_partitioned(f.read_table(spark, root, "predictions"), table)
    months = sorted(d for d in os.listdir(table) if d.startswith("month="))
    stamps = {m: sorted(os.path.getmtime(os.path.join(table, m, x)) for x in os.listdir(os.path.join(table, m)))
              for m in months}
    history = f.read_table(spark, root, "history")
    rows = f.fc.prediction_rows(f.seasonal_naive_next(history).forecasts, f.scalar_instant(history))
    touched = {f"month={r[0]}" for r in rows.select(f.F.date_format("ts", "yyyy-MM")).distinct().collect()}
    f.forecast_next_48h(spark, root, table_path=table, staging_path=str(tmp_path / "staging"))
    assert not os.path.exists(tmp_path / "staging")
    for m in months:
        if m not in touched:
            now = sorted(os.path.getmtime(os.path.join(table, m, x)) for x in os.listdir(os.path.join(table, m)))
            assert now == stamps[m], m
    full = spark.read.parquet(table).drop("month")
    want = f.forecast_next_48h(spark, root)
    assert full.exceptAll(want).count() == 0 and want.exceptAll(full).count() == 0


@pytest.fixture()
def large_tables(spark):
    """Joins as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def moved_rows(df):
    """Rows that a query passes from task to task."""
    def count(plan):
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if name.endswith("QueryStageExec"):
            return count(plan.plan())
        own = plan.metrics().get("shuffleRecordsWritten")
        below = plan.children()
        return (own.get().value() if own.isDefined() else 0) + sum(count(below.apply(i)) for i in range(below.size()))

    df.collect()
    return count(df._jdf.queryExecution().executedPlan())


def test_backtest_moves_stored_hours_not_contexts(spark, large_tables):
    from pyspark.sql import functions as F

    hours, start, fc = 24 * 60, 1_700_000_000 // 3600 * 3600, f.fc
    history = spark.range(2 * hours).repartition(3).select(
        F.concat(F.lit("s"), F.col("id") % 2).alias("series_id"),
        F.timestamp_seconds(F.lit(start) + F.floor(F.col("id") / 2) * 3600).alias("ts"),
        (F.col("id") * 7919 % 1013).cast("double").alias("value"),
    ).localCheckpoint()
    first, last = (F.timestamp_seconds(F.lit(start + 3600 * h)) for h in (168, hours - 1))
    rows, skipped = fc.seasonal_naive(history, fc.backtest_anchors(history, first, last))
    assert rows.count() == 2 * 27 * 48 and skipped.isEmpty()
    assert moved_rows(rows) < 2 * history.count()


def test_backtest_anchors_move_the_last_hours_before_origins_only(spark, large_tables):
    from pyspark.sql import functions as F

    start, step, fc = 1_700_000_000 // 3600 * 3600, 48 * 3600, f.fc
    hours = [h for h in range(1_500) if h % 700 > 130 and h % 97]
    history = spark.createDataFrame([(s, start + 3600 * h) for s in "ab" for h in hours], "series_id string, at long").select(
        "series_id", F.timestamp_seconds("at").alias("ts")).repartition(3).localCheckpoint()
    first, last = start + 3600 * 100, start + 3600 * 1_499
    anchors = fc.backtest_anchors(history, F.timestamp_seconds(F.lit(first)), F.timestamp_seconds(F.lit(last)))
    found = anchors.select("series_id", F.unix_seconds("origin"), F.unix_seconds("last_ts"))
    wanted = [(s, o, max(start + 3600 * h for h in hours if start + 3600 * h <= o))
              for s in "ab" for o in range(first, last + 1, step) if o >= start + 3600 * hours[0]]
    assert sorted(map(tuple, found.collect())) == wanted
    assert moved_rows(anchors) < history.count() / 5


def test_backtest_scores_move_each_stored_hour_a_few_times(spark, root, large_tables):
    assert moved_rows(f.backtest_mape_by_period(spark, root)) < 4 * f.read_table(spark, root, "history").count()
