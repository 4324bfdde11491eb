import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattline.plans import refresh as r

CASES = [
    (r.refresh_history, r.REFRESH_HISTORY_SQL, ["series_id", "ts"]),
    (r.refresh_history_hold_back, r.REFRESH_HISTORY_HOLD_BACK_SQL, ["series_id", "ts"]),
    (r.refresh_from_responses, r.REFRESH_FROM_RESPONSES_SQL, ["series_id", "ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_equivalent_sql(spark, root, job, sql, key):
    assert_same(job(spark, root), sql, root, key)


def test_second_refresh_changes_nothing(spark, root):
    first = r.run_refresh(spark, root)
    again = r.refresh_from_readings(first.history, r.read_table(spark, root, "readings"),
                                    r.scalar_instant(r.read_table(spark, root, "readings"), "received_at"))
    assert again.inserted.count() == 0
    assert again.history.count() == first.history.count()


def test_report_matches_equivalent_sql(spark, root):
    assert_same(r.refresh_report(spark, root), r.REFRESH_REPORT_SQL, root, ["series_id"])


def test_failed_latest_response_skips_its_series(spark):
    # Made-up landed responses: series a's latest response failed, series b's succeeded.
    body = ('{"short_term":[{"values":[' + ",".join(
        f'{{"start_date":"2024-05-01T{h:02d}:{m:02d}:00+02:00","value":{10 * h + m}}}'
        for h in range(2, 5) for m in (0, 15, 30, 45)) + ']}]}')
    responses = spark.createDataFrame([
        (1, "a", "2024-05-01 00:00:00", 200, body),
        (2, "a", "2024-05-02 00:00:00", 500, '{"error":"x"}'),
        (3, "b", "2024-05-02 00:00:00", 200, body),
    ], "response_id long, series_id string, fetched_at string, status int, body string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    history = spark.createDataFrame([], "series_id string, ts timestamp, value double, source string")
    result, skipped = r.refresh_from_latest_responses(history, responses)
    assert [(s.series_id, s.status) for s in skipped.collect()] == [("a", 500)]
    rows = result.history.orderBy("ts").collect()
    assert {x.series_id for x in rows} == {"b"} and len(rows) == 3 and {x.source for x in rows} == {"api"}
    assert rows[0].value == (20 + 35 + 50 + 65) / 4


def test_response_report_matches_equivalent_sql(spark, root):
    assert_same(r.refresh_from_responses_report(spark, root), r.REFRESH_FROM_RESPONSES_REPORT_SQL, root, ["series_id"])
