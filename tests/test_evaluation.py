import pytest

from tests.oracle import assert_same
from wattline.plans import evaluation as e

CASES = [
    (e.align_forecasts, e.ALIGN_FORECASTS_SQL, ["series_id", "ts"]),
    (e.mape_by_model, e.MAPE_BY_MODEL_SQL, ["model_name"]),
    (e.mae_by_model, e.MAE_BY_MODEL_SQL, ["model_name"]),
    (e.leaderboard, e.LEADERBOARD_SQL, ["model_name"]),
    (e.dashboard_summary, e.DASHBOARD_SUMMARY_SQL, ["series_id"]),
    (e.period_mape_report, e.PERIOD_MAPE_REPORT_SQL, ["series_id", "period"]),
    (e.area_load, e.AREA_LOAD_SQL, ["area_code", "ts"]),
    (e.grid_forecast, e.GRID_FORECAST_SQL, ["area_code", "ts"]),
    (e.forecast_scorecard, e.FORECAST_SCORECARD_SQL, ["series_id", "model_name", "step"]),
    (e.seasonal_naive_mae, e.SEASONAL_NAIVE_MAE_SQL, ["series_id"]),
    (e.high_water_mark, e.HIGH_WATER_MARK_SQL, ["series_id"]),
    (e.latest_context, e.LATEST_CONTEXT_SQL, ["series_id", "ts"]),
    (e.tail_days, e.TAIL_DAYS_SQL, ["days", "series_id", "ts"]),
    (e.trailing_30_days, e.TRAILING_30_DAYS_SQL, ["series_id", "ts"]),
    (e.in_period, e.IN_PERIOD_SQL, ["period", "series_id", "ts"]),
    (e.context_before, e.CONTEXT_BEFORE_SQL, ["period", "series_id", "ts"]),
    (e.backtest_view, e.BACKTEST_VIEW_SQL, ["period", "series_id", "kind", "ts"]),
    (e.interval_band, e.INTERVAL_BAND_SQL, ["series_id", "vertex"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_equivalent_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), sql, root, key)


def test_range_join_paths_agree(spark, root):
    from wattline.operators.windows import range_join
    from wattline.sources.tables import read_table

    history = read_table(spark, root, "history").select("series_id", "ts", "value")
    periods = read_table(spark, root, "periods").select("period", "start_ts", "end_ts")
    small = range_join(history, periods, "start_ts", "end_ts", True)
    large = range_join(history, periods, "start_ts", "end_ts", True, broadcast_limit=1)
    assert small.count() > 0
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    half_small = range_join(history, periods, "start_ts", "end_ts", False)
    half_large = range_join(history, periods, "start_ts", "end_ts", False, broadcast_limit=1)
    assert half_small.exceptAll(half_large).count() == 0 and half_large.exceptAll(half_small).count() == 0
