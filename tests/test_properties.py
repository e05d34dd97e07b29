"""Laws that tie the reports together, checked on the test tables."""

import collections

from pyspark.sql import functions as F

from adsight import jobs
from adsight.sources.tables import load_tables

from conftest import data

SF = data("sf0.01")


def _total(df, col="ErrorCount"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_grain_totals(spark):
    a1 = _total(jobs.errors_by_owner_account_label(spark, SF))
    a2 = _total(jobs.errors_by_day(spark, SF))
    a3 = _total(jobs.errors_by_owner_account(spark, SF))
    a4 = _total(jobs.errors_by_owner(spark, SF))
    assert a1 == a3 == a4 > 0
    assert a2 <= a1


def test_links_sum_to_owner_accounts(spark):
    links = jobs.account_error_links(spark, SF).groupBy("buid", "fad_ad_account_id").agg(F.sum("ErrorCount").alias("n"))
    a3 = jobs.errors_by_owner_account(spark, SF)
    diff = links.join(a3, ["buid", "fad_ad_account_id"], "full").where(F.col("n").isNull() | F.col("ErrorCount").isNull() | (F.col("n") != F.col("ErrorCount")))
    assert diff.count() == 0


def test_row_reports_keep_row_count(spark):
    n = jobs.ad_detail(spark, SF).count()
    assert jobs.ad_feedback(spark, SF).count() == n == jobs.review_report(spark, SF).count()
    fanout = jobs.detail_fanout_by_ad(spark, SF)
    assert _total(fanout, "detail_rows") == n
    assert fanout.where((F.col("detail_rows") < F.col("versions")) | (F.col("versions") < 1)).count() == 0


def test_results_ignore_partitioning(spark):
    tables = load_tables(spark, SF)
    shuffled = {name: df.repartition(13) for name, df in tables.items()}
    base = collections.Counter(map(tuple, jobs.errors_by_day(spark, tables).collect()))
    again = collections.Counter(map(tuple, jobs.errors_by_day(spark, shuffled).collect()))
    assert base == again


def test_labels_and_messages_null_together(spark):
    labels = jobs.feedback_labels(spark, SF)
    assert labels.where(F.col("Error").isNull() != F.col("message").isNull()).count() == 0


def test_feedback_outcomes_sum_to_rows(spark):
    outcomes = jobs.feedback_outcomes_by_account(spark, SF)
    total = outcomes.agg(F.sum(F.col("no_feedback") + F.col("unparsed") + F.col("labelled"))).first()[0]
    assert total == spark.read.parquet(f"{SF}/ads.parquet").count()


def test_owner_outcomes_match_owner_count(spark):
    outcomes = {r["outcome"]: r["profiles"] for r in jobs.owner_parse_outcomes(spark, SF).collect()}
    assert outcomes.get("owner_first", 0) == jobs.business_owners(spark, SF).count()


def test_all_grains_equal_their_queries(spark):
    grains = jobs.error_counts_all_grains(spark, SF)
    a1 = {tuple(r) for r in jobs.errors_by_owner_account_label(spark, SF).collect()}
    got = {(r["buid"], r["fad_ad_account_id"], r["Error"], r["ErrorCount"]) for r in grains.where(F.col("grain") == "owner_account_label").collect()}
    assert got == a1


def test_results_ignore_join_strategy(spark):
    """Sort-merge joins everywhere (as at scale, where no side fits a broadcast) give the same rows."""
    broadcast = {
        "spark.sql.autoBroadcastJoinThreshold": spark.conf.get("spark.sql.autoBroadcastJoinThreshold"),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None),
    }
    expected = {name: collections.Counter(map(tuple, getattr(jobs, name)(spark, SF).collect()))
                for name in ("ad_detail", "errors_by_day", "error_counts_all_grains", "errors_by_label")}
    try:
        for key in broadcast:
            spark.conf.set(key, "-1")
        for name, want in expected.items():
            df = getattr(jobs, name)(spark, SF)
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" not in plan
            assert collections.Counter(map(tuple, df.collect())) == want, name
    finally:
        for key, value in broadcast.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Counts whose ads meet their account's number of owners under a salt.
SALTED = ("errors_by_label", "error_rate_by_account", "detail_fanout_by_ad")


def test_hot_account_is_split_and_results_hold(spark):
    """A third of all ads in one account (rows made up from the test tables) under sort-merge joins.

    Adaptive execution splits a skewed partition by groups of map tasks, so the ads rows are spread
    over many map tasks first, as a large table read from many files is.
    """
    tables = load_tables(spark, SF)
    hot = F.xxhash64("ad_id") % 3 == 0
    manager = tables["accounts"].where(F.col("app_business_manager_id").isNotNull()).first()["app_business_manager_id"]
    skewed = dict(
        tables,
        ads=tables["ads"].repartition(16).withColumn(
            "ad_account_id", F.when(hot, F.lit("act_hot")).otherwise(F.col("ad_account_id"))
        ),
        accounts=tables["accounts"].unionByName(
            spark.createDataFrame([("act_hot", manager)], "ad_account_id string, app_business_manager_id bigint")
        ),
    )
    expected = {name: collections.Counter(map(tuple, getattr(jobs, name)(spark, skewed).collect()))
                for name in ("ad_detail", "errors_by_owner_account_label", *SALTED, "orphan_references")}
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        detail = jobs.ad_detail(spark, skewed)
        assert collections.Counter(map(tuple, detail.collect())) == expected["ad_detail"]
        assert "SortMergeJoin(skew=true)" in detail._jdf.queryExecution().executedPlan().toString()
        counts = jobs.errors_by_owner_account_label(spark, skewed)
        assert collections.Counter(map(tuple, counts.collect())) == expected["errors_by_owner_account_label"]
        for name in SALTED:
            counts = getattr(jobs, name)(spark, skewed)
            assert collections.Counter(map(tuple, counts.collect())) == expected[name], name
            assert "_salt" in counts._jdf.queryExecution().executedPlan().toString(), name
        assert collections.Counter(map(tuple, jobs.orphan_references(spark, skewed).collect())) == expected["orphan_references"]
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
