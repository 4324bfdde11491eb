import pytest

from tests.oracle import assert_same
from wattline.plans import features as f

CASES = [
    (f.densify_hourly, f.DENSIFY_HOURLY_SQL, ["series_id", "ts"]),
    (f.seasonal_fill, f.SEASONAL_FILL_SQL, ["series_id", "ts"]),
    (f.interpolate_linear, f.INTERPOLATE_LINEAR_SQL, ["series_id", "ts"]),
    (f.calendar_parts, f.CALENDAR_PARTS_SQL, ["series_id", "ts"]),
    (f.cyclic_encoding, f.CYCLIC_ENCODING_SQL, ["series_id", "ts"]),
    (f.holiday_calendar, f.HOLIDAY_CALENDAR_SQL, ["date"]),
    (f.flag_holidays, f.FLAG_HOLIDAYS_SQL, ["series_id", "ts"]),
    (f.lag_features, f.LAG_FEATURES_SQL, ["series_id", "ts"]),
    (f.rolling_features, f.ROLLING_FEATURES_SQL, ["series_id", "ts"]),
    (f.lag_diffs, f.LAG_DIFFS_SQL, ["series_id", "ts"]),
    (f.build_features, f.BUILD_FEATURES_SQL, ["series_id", "ts"]),
    (f.time_split, f.TIME_SPLIT_SQL, ["series_id", "ts"]),
    (f.expanding_folds, f.EXPANDING_FOLDS_SQL, ["series_id", "fold", "ts"]),
    (f.assemble_vectors, f.ASSEMBLE_VECTORS_SQL, ["series_id", "ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_equivalent_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), sql, root, key)
