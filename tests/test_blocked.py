"""Time-blocked operators must equal the per-series ones, with blocks far shorter than a series."""

import pytest
from pyspark.sql import functions as F

from wattline.operators import blocked, grid
from wattline.operators import features as feat
from wattline.sources.tables import read_table

BLOCK = 400  # hours: many blocks per series, and gaps that cross blocks


def _same(a, b, cols, tol=1e-6):
    key = ["series_id", "ts"]
    x = a.select(*key, *cols).toPandas().sort_values(key).reset_index(drop=True)
    y = b.select(*key, *cols).toPandas().sort_values(key).reset_index(drop=True)
    assert len(x) == len(y) > 0
    assert x[key].equals(y[key])
    for c in cols:
        if x[c].dtype.kind in "fc":
            assert (x[c].isna() == y[c].isna()).all(), c
            assert (x[c] - y[c]).abs().fillna(0).max() < tol, c
        else:
            assert (x[c].astype(object).where(x[c].notna(), None) == y[c].astype(object).where(y[c].notna(), None)).all(), c


@pytest.fixture(scope="module")
def history(spark):
    import os

    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "history")


def test_blocked_grid(history):
    h = history.select("series_id", "ts", "value")
    _same(blocked.densify(h, BLOCK), grid.densify(h), ["value", "stored"])


def test_blocked_features(history):
    _same(blocked.build_features(history, BLOCK), feat.build_features(history), list(feat.FEATURES) + ["value"])


def test_blocked_seasonal_fill(history):
    g = grid.densify(history.select("series_id", "ts", "value"))
    _same(blocked.seasonal_fill(g, BLOCK), grid.seasonal_fill(g), ["value", "filled"])


def test_blocked_interpolation_across_long_gaps(history):
    # Remove long stretches so gaps span several blocks.
    thinned = history.filter((F.hour("ts") == 0) | (F.dayofmonth("ts") % 9 != 0)).filter(
        ~F.col("ts").between(F.lit("2024-11-01").cast("timestamp"), F.lit("2024-12-10").cast("timestamp")))
    g = grid.densify(thinned.select("series_id", "ts", "value"))
    want = grid.interpolate(g, method_col="fill")
    _same(blocked.interpolate(g, BLOCK), want, ["value", "fill"])


def test_blocked_cleaning_chain(spark):
    import os

    from wattline.plans import cleaning

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    _same(cleaning.clean_hourly_series(spark, root, block_hours=BLOCK), cleaning.clean_hourly_series(spark, root),
          ["value", "fill_method"])


@pytest.mark.parametrize("job,cols", [
    ("densify_hourly", ["value", "stored"]), ("seasonal_fill", ["value", "filled"]), ("interpolate_linear", ["value"]),
    ("lag_features", ["value", "lag_24", "lag_168", "lag_336"]),
    ("rolling_features", ["rolling_24h", "rolling_7d", "rolling_24h_std"]), ("lag_diffs", ["diff_24_48", "diff_24_168"]),
])
def test_blocked_history_jobs(spark, job, cols):
    import os

    from wattline.plans import features

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    run = getattr(features, job)
    _same(run(spark, root, block_hours=BLOCK), run(spark, root), cols)
