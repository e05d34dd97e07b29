"""Streaming jobs: files land in two waves; the stream stops in between and resumes."""

import collections
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adsight import jobs
from adsight.schemas import ADS, REVIEWS
from adsight.streaming.jobs import STATE_STORE

from conftest import data

SF = data("sf0.01")
ODD = data("odd")


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def _land(spark, name, folder, spec, half, source=SF):
    """Write one half of a table into the landing folder as several files."""
    df = spark.read.schema(spec.schema).parquet(f"{source}/{name}.parquet")
    part = df.where((F.xxhash64(*df.columns) % 2 == 0) == (half == 0))
    part.repartition(3).write.mode("append").parquet(folder)


@pytest.fixture()
def landing(spark, scratch):
    return tempfile.mkdtemp(prefix="landing-", dir=scratch)


@pytest.mark.parametrize(
    "job, batch",
    [
        ("streaming_feedback_labels", "feedback_labels"),
        ("streaming_ad_detail", "ad_detail"),
        ("streaming_error_counts", "errors_by_owner_account_label"),
        ("streaming_daily_errors", "errors_by_day"),
    ],
)
def test_stream_resumes_to_batch_result(spark, landing, job, batch):
    folder = os.path.join(landing, "ads")
    _land(spark, "ads", folder, ADS, 0)
    kwargs = {"stream_path": folder}
    if job != "streaming_feedback_labels":
        kwargs["as_of"] = "2024-06-30"
    first = getattr(jobs, job)(spark, SF, **kwargs).count()
    _land(spark, "ads", folder, ADS, 1)
    final = getattr(jobs, job)(spark, SF, **kwargs)
    want = getattr(jobs, batch)(spark, SF, **({"as_of": "2024-06-30"} if "as_of" in kwargs else {}))
    assert first > 0
    assert _bag(final) == _bag(want)


@pytest.mark.parametrize("job, batch", [("streaming_ad_detail", "ad_detail"), ("streaming_error_counts", "errors_by_owner_account_label")])
def test_several_micro_batches_give_the_batch_result(spark, landing, job, batch):
    folder = os.path.join(landing, "ads")
    _land(spark, "ads", folder, ADS, 0)
    _land(spark, "ads", folder, ADS, 1)
    found = getattr(jobs, job)(spark, SF, as_of="2024-06-30", stream_path=folder, files_per_batch=2)
    assert _bag(found) == _bag(getattr(jobs, batch)(spark, SF, as_of="2024-06-30"))


def test_counts_only_grow(spark, landing):
    folder = os.path.join(landing, "ads")
    _land(spark, "ads", folder, ADS, 0)
    first = {tuple(r[:3]): r[3] for r in jobs.streaming_error_counts(spark, SF, as_of="2024-06-30", stream_path=folder).collect()}
    _land(spark, "ads", folder, ADS, 1)
    second = {tuple(r[:3]): r[3] for r in jobs.streaming_error_counts(spark, SF, as_of="2024-06-30", stream_path=folder).collect()}
    assert all(second[k] >= v for k, v in first.items())


def test_review_ingest_writes_each_id_once(spark, landing):
    folder = os.path.join(landing, "reviews")
    _land(spark, "reviews", folder, REVIEWS, 0)
    jobs.streaming_review_ingest(spark, SF, stream_path=folder)
    _land(spark, "reviews", folder, REVIEWS, 1)
    _land(spark, "reviews", folder, REVIEWS, 0)  # a repeated delivery of the first wave
    before = spark.conf.get(STATE_STORE, None)
    out = jobs.streaming_review_ingest(spark, SF, stream_path=folder)
    assert spark.conf.get(STATE_STORE, None) == before
    state = glob.glob(f"{jobs.publish.work_root(spark)}/streams/review_ingest/*/checkpoint/state/0/0/*")
    assert any(path.endswith(".zip") or path.endswith(".changelog") for path in state)  # as RocksDB keeps it
    assert out.count() == out.select("id").distinct().count()
    assert _bag(out) == _bag(spark.read.schema(REVIEWS.schema).parquet(f"{SF}/reviews.parquet").distinct())


def test_ads_upsert_matches_latest_versions(spark, landing):
    folder = os.path.join(landing, "ads")
    _land(spark, "ads", folder, ADS, 1)
    jobs.streaming_ads_upsert(spark, SF, stream_path=folder)
    _land(spark, "ads", folder, ADS, 0)
    out = jobs.streaming_ads_upsert(spark, SF, stream_path=folder)
    want = jobs.latest_ad_versions(spark, SF)
    key = ["ad_id", "updated_at"]
    assert _bag(out.select(*key)) == _bag(want.select(*key))
    assert out.count() == out.select("ad_id").distinct().count()


def test_error_counts_stream_on_odd_rows(spark, landing):
    """Nulls, repeated rows and repeated keys arrive in two waves; the counts end where a batch run does."""
    folder = os.path.join(landing, "ads")
    _land(spark, "ads", folder, ADS, 0, ODD)
    jobs.streaming_daily_errors(spark, ODD, as_of="2024-06-30", stream_path=folder)
    _land(spark, "ads", folder, ADS, 1, ODD)
    final = jobs.streaming_daily_errors(spark, ODD, as_of="2024-06-30", stream_path=folder)
    assert _bag(final) == _bag(jobs.errors_by_day(spark, ODD, as_of="2024-06-30"))


@pytest.fixture(scope="module")
def partitioned(spark, scratch):
    """The small tables with ``ads`` stored as a folder partitioned by creation date."""
    source, folder = data("sf0.001"), tempfile.mkdtemp(prefix="partitioned-", dir=scratch)
    for name in os.listdir(source):
        if name != "ads.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    spark.read.parquet(f"{source}/ads.parquet").repartition("created_date").write.partitionBy("created_date").parquet(f"{folder}/ads.parquet")
    return folder


@pytest.mark.parametrize(
    "job, batch",
    [
        ("streaming_feedback_labels", "feedback_labels"),
        ("streaming_ad_detail", "ad_detail"),
        ("streaming_error_counts", "errors_by_owner_account_label"),
        ("streaming_daily_errors", "errors_by_day"),
        ("streaming_ads_upsert", "latest_ad_versions"),
    ],
)
def test_streams_read_partitioned_ads(spark, partitioned, job, batch):
    found, expected = getattr(jobs, job)(spark, partitioned), getattr(jobs, batch)(spark, data("sf0.001"))
    assert _bag(found.select(expected.columns)) == _bag(expected)
