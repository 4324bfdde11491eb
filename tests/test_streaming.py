import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from wattline.operators.hourly import dedupe_first_reading, hourly_stats
from wattline.plans import cleaning
from wattline.streaming import jobs


def _feed_parts(spark, root, parts=4):
    """The readings table cut by arrival time into ``parts`` frames, earliest first."""
    r = spark.read.parquet(os.path.join(root, "readings.parquet"))
    ranked = r.withColumn("_k", F.ntile(parts).over(Window.orderBy("received_at", "series_id", "ts")))
    return [ranked.filter(F.col("_k") == k).drop("_k") for k in range(1, parts + 1)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_equals_batch_dedupe_across_restart(spark, root):
    parts = _feed_parts(spark, root)
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for k, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
    jobs.land_readings(spark, f"{folder}/*", f"{base}/store", f"{base}/ck", max_files_per_trigger=1)
    # The job stops; more files land; a restart resumes from the checkpoint.
    for k, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
    jobs.land_readings(spark, f"{folder}/*", f"{base}/store", f"{base}/ck", max_files_per_trigger=1)
    got = jobs.read_store(spark, f"{base}/store", jobs.READING_COLUMNS)
    want = cleaning.dedupe_first_reading(spark, root)
    assert _same(got, want.select(*jobs.READING_COLUMNS))


def test_landing_replayed_batch_changes_nothing(spark, root):
    base = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    batch = spark.read.parquet(os.path.join(root, "readings.parquet")).limit(5000)
    from wattline.operators.hourly import dedupe_first_reading
    from wattline.streaming.keyed_store import merge_batch, open_store

    merge_batch(open_store(spark, f"{base}/store"), batch, dedupe_first_reading, jobs.READING_COLUMNS)
    once = jobs.read_store(spark, f"{base}/store", jobs.READING_COLUMNS).toPandas()
    merge_batch(open_store(spark, f"{base}/store"), batch, dedupe_first_reading, jobs.READING_COLUMNS)
    twice = jobs.read_store(spark, f"{base}/store", jobs.READING_COLUMNS).toPandas()
    assert len(once) == len(twice)
    key = ["series_id", "ts"]
    assert once.sort_values(key).reset_index(drop=True).equals(twice.sort_values(key).reset_index(drop=True))


def test_hourly_stream_equals_batch(spark, root):
    got = jobs.hourly_mean_stream(spark, root)
    stats = hourly_stats(spark.read.parquet(os.path.join(root, "readings.parquet")))
    want = stats.select("series_id", "ts", "n", "has_minute0",
                        F.when((F.col("n") >= 4) & F.col("has_minute0"), F.col("mean")).alias("value"))
    g = got.toPandas().sort_values(["series_id", "ts"]).reset_index(drop=True)
    w = want.toPandas().sort_values(["series_id", "ts"]).reset_index(drop=True)
    assert len(g) == len(w)
    assert (g["n"].values == w["n"].values).all()
    assert (g["has_minute0"].values == w["has_minute0"].values).all()
    diff = (g["value"] - w["value"]).abs().fillna(0)
    assert (g["value"].isna() == w["value"].isna()).all() and diff.max() < 1e-6


def test_refresh_stream_only_adds_hours(spark, root):
    got = jobs.refresh_history_stream(spark, root)
    stored = spark.read.parquet(os.path.join(root, "history.parquet"))
    assert got.join(stored, ["series_id", "ts"], "left_anti").count() > 0
    assert got.groupBy("series_id", "ts").count().filter("count > 1").count() == 0
    assert _same(got.join(stored.select("series_id", "ts"), ["series_id", "ts"], "left_semi"), stored)


def test_hourly_stream_resumes_after_a_stop(spark, root):
    parts = _feed_parts(spark, root, parts=3)
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    parts[0].coalesce(1).write.parquet(f"{folder}/part-0")
    jobs.hourly_means(spark, f"{folder}/*", f"{base}/store", f"{base}/ck", max_files_per_trigger=1)
    # Stopped; the rest of the feed lands, and the restarted stream picks up its state.
    for k, part in enumerate(parts[1:], start=1):
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
    jobs.hourly_means(spark, f"{folder}/*", f"{base}/store", f"{base}/ck", max_files_per_trigger=1)
    got = jobs.hourly_from_totals(jobs.read_store(spark, f"{base}/store", jobs.HOURLY_COLUMNS))
    stats = hourly_stats(spark.read.parquet(os.path.join(root, "readings.parquet")))
    want = stats.select("series_id", "ts", "n", "has_minute0",
                        F.when((F.col("n") >= 4) & F.col("has_minute0"), F.col("mean")).alias("value"))
    g = got.toPandas().sort_values(["series_id", "ts"]).reset_index(drop=True)
    w = want.toPandas().sort_values(["series_id", "ts"]).reset_index(drop=True)
    assert len(g) == len(w) and (g["n"].values == w["n"].values).all()
    assert (g["value"].isna() == w["value"].isna()).all()
    assert (g["value"] - w["value"]).abs().fillna(0).max() < 1e-6


@pytest.mark.parametrize("hold_back", [False, True])
def test_single_batch_stream_refresh_equals_batch_refresh(spark, root, hold_back):
    from wattline.plans.refresh import refresh_history, refresh_history_hold_back

    key = ["series_id", "ts"]
    streamed = jobs.refresh_history_stream(spark, root, hold_back=hold_back).toPandas().sort_values(key).reset_index(drop=True)
    batch = (refresh_history_hold_back if hold_back else refresh_history)(spark, root).toPandas().sort_values(key).reset_index(drop=True)
    assert streamed[key + ["source"]].equals(batch[key + ["source"]])
    assert (streamed["value"].isna() == batch["value"].isna()).all()
    assert (streamed["value"] - batch["value"]).abs().fillna(0).max() < 1e-6


def test_stream_refresh_over_several_arrivals(spark, root):
    parts = _feed_parts(spark, root, parts=3)
    folder = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    base = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    stored = spark.read.parquet(os.path.join(root, "history.parquet"))
    stored.write.parquet(f"{base}/history")
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/part-{k}")
        jobs.refresh_stream(spark, f"{folder}/*", f"{base}/history", f"{base}/raw", f"{base}/ck")
    got = spark.read.parquet(f"{base}/history")
    assert got.groupBy("series_id", "ts").count().filter("count > 1").count() == 0
    assert _same(got.join(stored.select("series_id", "ts"), ["series_id", "ts"], "left_semi"), stored)
    assert got.count() > stored.count()


def test_a_merge_stopped_before_it_is_published_changes_nothing_and_can_run_again(spark, root, tmp_path, monkeypatch):
    from wattline.streaming import keyed_store as ks

    first, second = _feed_parts(spark, root, parts=2)
    store = str(tmp_path / "store")
    merge = lambda batch: ks.merge_batch(ks.open_store(spark, store), batch, dedupe_first_reading, jobs.READING_COLUMNS)
    wanted = [dedupe_first_reading(x).select(*jobs.READING_COLUMNS) for x in (first, first.unionByName(second))]
    with monkeypatch.context() as stopped:
        stopped.setattr(ks.Ledger, "_write", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            merge(first)
    merge(first)
    with monkeypatch.context() as stopped:
        # The new partitions are written, but the run ends before it names them.
        stopped.setattr(ks.Ledger, "_name", lambda *_: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            merge(second)
    assert _same(ks.read_store(spark, store, jobs.READING_COLUMNS), wanted[0])
    merge(second)
    assert _same(ks.read_store(spark, store, jobs.READING_COLUMNS), wanted[1])


def test_a_new_checkpoint_on_an_old_store_loses_nothing(spark, root, tmp_path):
    parts = _feed_parts(spark, root, parts=3)
    store = str(tmp_path / "store")
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"feed{k}" / "files"))
        # Every stream counts its batches from 0.
        jobs.land_readings(spark, str(tmp_path / f"feed{k}" / "*"), store, str(tmp_path / f"checkpoint{k}"))
    want = cleaning.dedupe_first_reading(spark, root)
    assert _same(jobs.read_store(spark, store, jobs.READING_COLUMNS), want.select(*jobs.READING_COLUMNS))
