"""Snapshots, published report runs, per-owner export and the database reader."""

import collections
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adsight import jobs
from adsight.params import ReportParams
from adsight.schemas import INPUT_NAMES
from adsight.sinks import publish

from conftest import data

SF = data("sf0.001")
AS_OF = dt.date(2024, 6, 30)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def _copy_source(spark, folder):
    for name in INPUT_NAMES:
        spark.read.parquet(f"{SF}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def test_snapshot_reused_within_ttl_and_rebuilt_after(spark, scratch):
    source = tempfile.mkdtemp(prefix="source-", dir=scratch)
    _copy_source(spark, source)
    root = tempfile.mkdtemp(prefix="snap-", dir=scratch)
    first = jobs.detail_snapshot(spark, source, as_of=AS_OF, ttl_seconds=3600, now=T0, root=root)
    expected = _bag(jobs.ad_detail(spark, source, as_of=AS_OF))
    assert _bag(first) == expected
    built = publish.latest(spark, root)

    # The inputs change: half of the ads disappear from the source.
    ads = spark.read.parquet(f"{SF}/ads.parquet")
    ads.where("created_date < DATE'2024-05-15'").write.mode("overwrite").parquet(f"{source}/ads.parquet")
    changed = _bag(jobs.ad_detail(spark, source, as_of=AS_OF))
    assert changed != expected

    again = jobs.detail_snapshot(spark, source, as_of=AS_OF, ttl_seconds=3600, now=T0 + dt.timedelta(minutes=30), root=root)
    assert publish.latest(spark, root).run_id == built.run_id
    assert _bag(again) == expected
    later = jobs.detail_snapshot(spark, source, as_of=AS_OF, ttl_seconds=3600, now=T0 + dt.timedelta(hours=2), root=root)
    assert publish.latest(spark, root).run_id != built.run_id
    assert _bag(later) == changed


def test_failed_rebuild_keeps_previous_snapshot(spark, scratch):
    from adsight.sinks.snapshot import cached_detail

    root = tempfile.mkdtemp(prefix="snap-", dir=scratch)
    good = jobs.detail_snapshot(spark, SF, as_of=AS_OF, ttl_seconds=60, now=T0, root=root)
    before = publish.latest(spark, root)

    def broken():
        raise RuntimeError("source unavailable")

    with pytest.raises(RuntimeError):
        cached_detail(spark, broken, root, before.key, 60, now=T0 + dt.timedelta(hours=1))
    assert publish.latest(spark, root).run_id == before.run_id
    assert _bag(spark.read.parquet(f"{before.path}/ad_detail")) == _bag(good)


def test_report_refresh_publishes_nine_tables(spark, scratch):
    root = tempfile.mkdtemp(prefix="refresh-", dir=scratch)
    counts = {r["report"]: r["rows"] for r in jobs.report_refresh(spark, SF, as_of=AS_OF, root=root).collect()}
    assert set(counts) == {
        "ad_detail", "lookup_ad", "lookup_account", "ad_feedback", "review_report",
        "errors_by_owner_account_label", "errors_by_day", "errors_by_owner_account", "errors_by_owner",
    }
    current = publish.latest(spark, root)
    assert set(os.listdir(current.path)) == set(counts)
    for name in ("ad_detail", "errors_by_day", "errors_by_owner"):
        stored = spark.read.parquet(f"{current.path}/{name}")
        assert _bag(stored) == _bag(getattr(jobs, name)(spark, SF, as_of=AS_OF))
        assert counts[name] == stored.count()
    assert counts["lookup_ad"] == 0 and counts["lookup_account"] == 0


def test_owner_export_partitions(spark, scratch):
    from adsight.plans.refresh import read_owner_export

    path = os.path.join(tempfile.mkdtemp(prefix="export-", dir=scratch), "owners")
    written = jobs.owner_report_export(spark, SF, as_of=AS_OF, path=path)
    report = jobs.review_report(spark, SF, as_of=AS_OF).where("buid IS NOT NULL")
    assert _bag(written) == _bag(report)
    runs = os.listdir(os.path.join(path, "runs"))
    assert len([r for r in runs if r.startswith("run=")]) == 1
    run_dir = os.path.join(path, "runs", [r for r in runs if r.startswith("run=")][0])
    folders = {name for name in os.listdir(run_dir) if name.startswith("owner=")}
    assert folders == {f"owner=id-{r[0]}" for r in report.select("buid").distinct().collect()}

    # A later run over fewer owners replaces only their partitions; the others stay readable.
    one_owner = sorted(r[0] for r in report.select("buid").distinct().collect())[0]
    smaller = jobs.review_report(spark, SF, as_of=AS_OF).where(f"buid = '{one_owner}' AND Error IS NOT NULL")
    from adsight.plans.refresh import export_by_owner

    export_by_owner(smaller, path)
    current = read_owner_export(spark, path, report.schema)
    expected = _bag(report.where(f"buid <> '{one_owner}'")) + _bag(smaller)
    assert _bag(current) == expected

    # An owner id can be empty, which is not the same as missing.
    blank = smaller.withColumn("buid", F.lit(""))
    assert _bag(export_by_owner(blank, path)) == _bag(blank)
    assert _bag(read_owner_export(spark, path, report.schema)) == expected + _bag(blank)


def test_fresh_snapshot_needs_no_inputs(spark, scratch):
    root = tempfile.mkdtemp(prefix="snap-", dir=scratch)
    source = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    publish.write_tables({"ad_detail": jobs.ad_detail(spark, SF, as_of=AS_OF)}, publish.run_folder(root, "first"))
    publish.mark_published(spark, root, "first", T0, publish.stable_key(source, AS_OF, ReportParams().days))
    found = jobs.detail_snapshot(spark, source, as_of=AS_OF, ttl_seconds=60, now=T0, root=root)
    assert _bag(found) == _bag(jobs.ad_detail(spark, SF, as_of=AS_OF))


def test_database_failure_raises(spark):
    from adsight.sources.jdbc import read_jdbc

    with pytest.raises(Exception):
        # No driver serves this made-up URL, so the connection fails without any database engine.
        read_jdbc(spark, "jdbc:adsight-unreachable://nowhere.invalid/warehouse", "SELECT 1").collect()


def test_failed_refresh_keeps_previous_reports(spark, scratch):
    from pyspark.sql import functions as F

    from adsight.sources.tables import MissingColumnsError, load_tables

    root = tempfile.mkdtemp(prefix="refresh-", dir=scratch)
    jobs.report_refresh(spark, SF, as_of=AS_OF, root=root)
    before = publish.latest(spark, root)
    detail_before = _bag(spark.read.parquet(f"{before.path}/ad_detail"))

    # A missing required column stops the run before anything is written.
    tables = load_tables(spark, SF)
    with pytest.raises(MissingColumnsError):
        jobs.report_refresh(spark, dict(tables, reviews=tables["reviews"].drop("level")), as_of=AS_OF, root=root)
    # A failure while writing (a row that cannot be computed) leaves no pointer either.
    broken_ads = tables["ads"].withColumn(
        "ad_review_feedback", F.when(F.col("ad_id").isNotNull(), F.raise_error(F.lit("extract failed"))).otherwise(F.col("ad_review_feedback"))
    )
    with pytest.raises(Exception):
        jobs.report_refresh(spark, dict(tables, ads=broken_ads), as_of=AS_OF, root=root)

    assert publish.latest(spark, root).run_id == before.run_id
    assert _bag(spark.read.parquet(f"{before.path}/ad_detail")) == detail_before
