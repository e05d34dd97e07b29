"""Versions, approximate reports and the sampled estimate."""

import collections
import math

from pyspark.sql import functions as F

from adsight import jobs
from adsight.operators.versions import latest_versions
from adsight.schemas import ADS

from conftest import data

SF = data("sf0.01")


def test_latest_version_per_ad(spark):
    ads = spark.read.schema(ADS.schema).parquet(f"{data('odd')}/ads.parquet")
    latest = latest_versions(ads)
    assert latest.count() == ads.select("ad_id").distinct().count()
    newest = ads.groupBy("ad_id").agg(F.max("updated_at").alias("m"))
    joined = latest.join(newest, "ad_id")
    assert joined.where(~F.col("updated_at").eqNullSafe(F.col("m"))).count() == 0


def test_latest_versions_merge_law(spark):
    ads = spark.read.schema(ADS.schema).parquet(f"{SF}/ads.parquet")
    older = ads.where(F.xxhash64("ad_id", "updated_at") % 3 != 0)
    newer = ads.where(F.xxhash64("ad_id", "updated_at") % 3 == 0)
    twice = latest_versions(latest_versions(older).unionByName(newer))
    once = latest_versions(ads)
    key = ["ad_id", "updated_at"]
    assert collections.Counter(map(tuple, twice.select(*key).collect())) == collections.Counter(map(tuple, once.select(*key).collect()))


def test_distinct_estimates_within_five_percent(spark):
    exact = {r["Error"]: r["ads"] for r in jobs.errors_by_label(spark, SF).collect()}
    est = {r["Error"]: r["ads_estimate"] for r in jobs.approx_distinct_ads_by_label(spark, SF).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    owners = {r["buid"]: r["ads"] for r in jobs.distinct_error_ads_by_owner(spark, SF).collect()}
    est_o = {r["buid"]: r["ads_estimate"] for r in jobs.approx_error_ads_by_owner(spark, SF).collect()}
    assert set(est_o) == set(owners)
    assert all(abs(est_o[k] - owners[k]) <= 0.05 * owners[k] for k in owners)


def test_quantiles_are_exact_on_small_lists(spark):
    per_owner = collections.defaultdict(list)
    for r in jobs.errors_by_owner_account(spark, SF).collect():
        per_owner[r["buid"]].append(r["ErrorCount"])

    def quantile(values, q):
        values = sorted(values)
        return float(values[max(0, math.ceil(q * len(values)) - 1)])

    for r in jobs.approx_error_quantiles_by_owner(spark, SF).collect():
        values = per_owner[r["buid"]]
        assert r["accounts"] == len(values)
        assert r["p50"] == quantile(values, 0.5) and r["p90"] == quantile(values, 0.9)


def test_top_labels_bounds(spark):
    exact = {r["Error"]: r["ErrorCount"] for r in jobs.errors_by_label(spark, SF).collect()}
    n = sum(exact.values())
    got = {r["Error"]: r["count_estimate"] for r in jobs.approx_top_error_labels(spark, SF).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_sample_is_reproducible_and_unbiased(spark):
    a = sorted(map(tuple, jobs.sampled_error_counts(spark, SF, fraction=0.5, seed=3).collect()))
    b = sorted(map(tuple, jobs.sampled_error_counts(spark, SF, fraction=0.5, seed=3).collect()))
    assert a == b
    exact = sum(r["ErrorCount"] for r in jobs.errors_by_label(spark, SF).collect())
    est = sum(v for _, v in a)
    assert abs(est - exact) <= 0.1 * exact


def test_status_transitions_law(spark):
    rows = jobs.status_transitions(spark, SF).collect()
    assert all(r["from_status"] != r["to_status"] and r["ads"] <= r["transitions"] for r in rows)


def test_status_transitions_of_a_hot_ad_spread_over_ranges(spark):
    """One ad holding most versions (made-up rows) gives the same transitions whatever the split."""
    import datetime as dt

    from adsight.operators.versions import status_transitions

    statuses = ["ACTIVE", "PAUSED", "DISAPPROVED", "ACTIVE", "ACTIVE", "WITH_ISSUES"]
    rows = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), statuses[(i * 7) % 6]) for i in range(3000)]
    rows += [("cold", dt.datetime(2024, 1, 1), "PAUSED"), ("cold", dt.datetime(2024, 1, 2), "ACTIVE"),
             ("cold", dt.datetime(2024, 1, 2), "PAUSED"), ("tied", None, "ACTIVE")]
    ads = spark.createDataFrame(rows, "ad_id string, updated_at timestamp_ntz, effective_status string")

    expected = collections.Counter()
    ads_per_pair = collections.defaultdict(set)
    versions = sorted({r for r in rows if r[1] is not None and r[2] is not None})
    for prev, cur in zip(versions, versions[1:]):
        if prev[0] == cur[0] and prev[2] != cur[2]:
            expected[(prev[2], cur[2])] += 1
            ads_per_pair[(prev[2], cur[2])].add(cur[0])
    want = {(k[0], k[1], n, len(ads_per_pair[k])) for k, n in expected.items()}
    for ranges in (1, 7, 32):
        assert set(map(tuple, status_transitions(ads, ranges).collect())) == want


def test_current_state_rewrites_only_touched_buckets(spark, scratch):
    import os
    import tempfile

    from adsight.sinks.bucketed import current_ads

    ads = spark.read.schema(ADS.schema).parquet(f"{SF}/ads.parquet")
    table = current_ads(spark, tempfile.mkdtemp(prefix="state-", dir=scratch), buckets=16)
    table.merge(ads, "000000000001")
    first = table.manifest()
    assert len(first) == 16
    few = ads.where(F.col("ad_id").isin([r[0] for r in ads.select("ad_id").distinct().limit(3).collect()]))
    table.merge(few, "000000000002")
    second = table.manifest()
    changed = {b for b in second if second[b] != first[b]}
    assert 1 <= len(changed) <= 3
    assert all(os.path.basename(os.path.dirname(os.path.dirname(second[b]))).startswith("000000000002-") for b in changed)
    key = ["ad_id", "updated_at"]
    got = collections.Counter(map(tuple, table.read().select(*key).collect()))
    want = collections.Counter(map(tuple, latest_versions(ads).select(*key).collect()))
    assert got == want
