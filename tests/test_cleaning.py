import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattline.operators.hourly import hourly_mean, hourly_versions
from wattline.plans import cleaning as c
from wattline.sources.tables import read_table

CASES = [
    (c.hourly_mean, c.HOURLY_MEAN_SQL, ["series_id", "ts"]),
    (c.hourly_mean_lenient, c.HOURLY_MEAN_LENIENT_SQL, ["series_id", "ts"]),
    (c.hourly_value_versions, c.HOURLY_VALUE_VERSIONS_SQL, ["series_id", "ts", "known_from"]),
    (c.on_the_hour, c.ON_THE_HOUR_SQL, None),
    (c.attach_hourly_mean, c.ATTACH_HOURLY_MEAN_SQL, None),
    (c.dedupe_first_reading, c.DEDUPE_FIRST_READING_SQL, ["series_id", "ts"]),
    (c.utc_hour_parts, c.UTC_HOUR_PARTS_SQL, None),
    (c.resample_hourly, c.RESAMPLE_HOURLY_SQL, ["series_id", "ts"]),
    (c.clean_hourly_series, c.CLEAN_HOURLY_SERIES_SQL, ["series_id", "ts"]),
    (c.fill_method_report, c.FILL_METHOD_REPORT_SQL, ["series_id"]),
    (c.weekly_naive_mape, c.WEEKLY_NAIVE_MAPE_SQL, ["series_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[f.__name__ for f, _, _ in CASES])
def test_matches_equivalent_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), sql, root, key)


def test_versions_at_any_time_are_the_means_of_what_had_arrived(spark, root):
    readings = read_table(spark, root, "readings").persist()
    versions = hourly_versions(readings).withColumn("value", F.round("value", 6)).persist()
    arrival = F.percentile_approx(F.unix_micros("received_at"), [0.1, 0.5, 0.99, 1.0])
    times = [F.timestamp_micros(F.lit(t)) for t in readings.select(arrival).first()[0]]
    for known in times:
        then = versions.filter((F.col("known_from") <= known) & (F.col("known_to").isNull() | (F.col("known_to") > known)))
        want = hourly_mean(readings.filter(F.col("received_at") <= known)).withColumn("value", F.round("value", 6))
        got = then.select(*want.columns)
        assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
