import pytest
from pyspark.sql import functions as F


def test_refetch_plan_of_overlapping_nested_and_failed_responses(spark):
    from wattline.sources.slices import refetch_plan

    days = lambda df, *columns: df.withColumns({c: F.timestamp_seconds(F.col(c) * 86_400) for c in columns})
    series = days(spark.createDataFrame([("a", "NET", 0, 400), ("b", "NET", 10, None), ("c", "NET", 9, 9), ("d", "NET", None, 5)],
                                        "series_id string, kind string, backfill_from int, backfill_to int"), "backfill_from", "backfill_to")
    # Series a: one range inside another, two that touch, one reversed; response 6 brought no data.
    asked = [(1, "a", -5, 20), (2, "a", 3, 10), (3, "a", 20, 30), (4, "a", 60, 40), (5, "a", 390, 500), (6, "a", 100, 110), (7, "b", 30, 40)]
    responses = days(spark.createDataFrame(asked, "response_id int, series_id string, slice_start int, slice_end int"), "slice_start", "slice_end")
    answered = responses.filter("response_id not in (6, 7)").select("response_id")
    found = refetch_plan(series, responses, answered, F.timestamp_seconds(F.lit(50 * 86_400))).select(
        "series_id", *[(F.unix_seconds(c) / 86_400).cast("int") for c in ("slice_start", "slice_end")], "attempts").collect()
    assert sorted(map(tuple, found)) == [("a", 30, 210, 1), ("a", 210, 390, 0), ("b", 10, 50, 1)]
