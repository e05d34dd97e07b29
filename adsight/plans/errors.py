"""Error count reports over the linked review report.

All counts are of joined report rows with a non-NULL error label (an empty label is a label),
not of ads. The owner grains drop rows whose owner is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.accounts import account_link, normalize_account_id
from adsight.operators.counts import ordered, require_keys, weighted_count
from adsight.params import ReportParams
from adsight.plans.scope import scoped_rows, side

A1_KEYS = ["buid", "fad_ad_account_id", "Error"]
A2_KEYS = ["fad_updated_at", "buid", "fad_ad_account_id", "Error"]
A3_KEYS = ["buid", "fad_ad_account_id"]
A4_KEYS = ["buid"]

def owner_error_cells(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Error rows with a known owner at the finest count grain, as weights.

    Columns: ``fad_updated_at``, ``buid``, ``fad_ad_account_id`` (normalised), ``Error``,
    ``business_manager_id``, ``weight``. The scope is summed per (raw account, label, day) first;
    only then is it joined to the account's owner rows, whose multiplicity multiplies the weight.
    """
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="none")
    pre = weighted_count(rows, ["fad_ad_account_id", "Error", "fad_updated_at"], name="weight")
    own = side(tables, "ownership").where(F.col("buid").isNotNull()).select(
        F.col("ad_account_id").alias("_own_account"), "buid", "business_manager_id"
    )
    joined = pre.join(own, F.col("fad_ad_account_id") == F.col("_own_account"), "inner")
    return joined.select(
        "fad_updated_at",
        "buid",
        normalize_account_id(F.col("fad_ad_account_id")).alias("fad_ad_account_id"),
        "Error",
        "business_manager_id",
        "weight",
    )


def _grain(cells: DataFrame, keys: list[str]) -> DataFrame:
    return ordered(weighted_count(require_keys(cells, keys), keys), keys)


def errors_by_owner_account_label(tables, params) -> DataFrame:
    return _grain(owner_error_cells(tables, params), A1_KEYS)


def errors_by_day(tables, params) -> DataFrame:
    return _grain(owner_error_cells(tables, params), A2_KEYS)


def errors_by_owner_account(tables, params) -> DataFrame:
    return _grain(owner_error_cells(tables, params), A3_KEYS)


def errors_by_owner(tables, params) -> DataFrame:
    return _grain(owner_error_cells(tables, params), A4_KEYS)


def error_counts_all_grains(tables, params) -> DataFrame:
    """The four owner count tables in one pass, tagged by ``grain``.

    One aggregation with grouping sets over the pre-aggregated cells; ``grouping_id`` tells the
    grains apart. NULL days are dropped only from the day grain, so the other grains keep them.
    """
    cells = owner_error_cells(tables, params)
    grouped = (
        cells.groupingSets([A1_KEYS, A2_KEYS, A3_KEYS, A4_KEYS], *A2_KEYS)
        .agg(F.sum("weight").cast("bigint").alias("ErrorCount"), F.grouping_id().alias("_gid"))
    )
    # grouping_id bits follow the column order (fad_updated_at, buid, account, Error); a set bit
    # means the column is aggregated away.
    grain = (
        F.when(F.col("_gid") == 8, "owner_account_label")
        .when(F.col("_gid") == 0, "day_owner_account_label")
        .when(F.col("_gid") == 9, "owner_account")
        .when(F.col("_gid") == 11, "owner")
    )
    return (
        grouped.where((F.col("_gid") != 0) | F.col("fad_updated_at").isNotNull())
        .select(grain.alias("grain"), *A2_KEYS, "ErrorCount")
    )


def account_error_links(tables, params) -> DataFrame:
    """Error rows per owner, account and console link: one row per manager link of an account."""
    cells = owner_error_cells(tables, params).withColumn(
        "ad_acc_link",
        account_link(F.col("fad_ad_account_id"), F.col("business_manager_id"), params.link_base, params.link_suffix),
    )
    return weighted_count(cells, ["buid", "fad_ad_account_id", "ad_acc_link"])


def distinct_error_ads_by_owner(tables, params) -> DataFrame:
    """Per owner, distinct ads with an error label beside the fan-out row count."""
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="rows")
    rows = rows.where(F.col("buid").isNotNull())
    return rows.groupBy("buid").agg(
        F.count_distinct("fad_ad_id").alias("ads"), F.sum("weight").cast("bigint").alias("error_rows")
    )


def top_error_labels_by_owner(tables, params, top: int = 3) -> DataFrame:
    """The ``top`` most frequent labels of each owner; ties by label in binary order."""
    counts = weighted_count(require_keys(owner_error_cells(tables, params), ["buid", "Error"]), ["buid", "Error"])
    w = Window.partitionBy("buid").orderBy(F.col("ErrorCount").desc(), F.col("Error").asc())
    return (
        counts.withColumn("label_rank", F.row_number().over(w))
        .where(F.col("label_rank") <= top)
        .select("buid", "label_rank", "Error", "ErrorCount")
    )


def rolling_errors_by_owner(tables, params, days: int = 7) -> DataFrame:
    """Daily error rows per owner with a trailing ``days``-day total (missing days count zero)."""
    cells = require_keys(owner_error_cells(tables, params), A2_KEYS)
    daily = weighted_count(cells, ["buid", "fad_updated_at"], name="errors")
    day_no = F.unix_date(F.col("fad_updated_at")).cast("bigint")
    w = Window.partitionBy("buid").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("buid", "fad_updated_at", "errors", F.sum("errors").over(w).cast("bigint").alias("errors_7d"))


def weekly_errors_by_owner(tables, params) -> DataFrame:
    """Per owner and week (starting Monday) of the update day: error rows and distinct labelled ads.

    Shows whether an owner's review problems grow or shrink; rows without an update day or owner
    are left out, as in the daily counts.
    """
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="rows")
    rows = rows.where(F.col("buid").isNotNull() & F.col("fad_updated_at").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("fad_updated_at")))
    return rows.groupBy("buid", week.alias("week")).agg(
        F.sum("weight").cast("bigint").alias("error_rows"), F.count_distinct("fad_ad_id").alias("ads")
    )


def errors_by_label(tables, params) -> DataFrame:
    """Error rows and distinct ads per label, owners and accounts ignored."""
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    return rows.groupBy("Error").agg(
        F.sum("weight").cast("bigint").alias("ErrorCount"), F.count_distinct("fad_ad_id").alias("ads")
    )


def errors_by_objective(tables, params) -> DataFrame:
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=True, ownership="count")
    return weighted_count(rows, ["fcd_objective", "Error"])


def errors_by_campaign(tables, params) -> DataFrame:
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=True, ownership="count")
    return weighted_count(rows, ["fad_campaign_id", "fcd_objective", "Error"])


def campaign_objective_conflicts(tables, params) -> DataFrame:
    """Campaigns whose versions disagree on objective, with the error rows each version receives.

    A campaign listed with two objectives doubles its ads' report rows, one per objective, which
    splits and inflates the objective counts. One row per (campaign, objective) of such a campaign
    (a NULL objective is a version of its own), with its labelled report rows, 0 when none.
    """
    versions = tables["campaigns"].select("campaign_id", "objective").distinct()
    conflicting = (
        versions.groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .select("campaign_id")
    )
    pairs = versions.join(conflicting, "campaign_id", "left_semi")
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=True, ownership="count")
    counts = weighted_count(rows, ["fad_campaign_id", "fcd_objective"], name="error_rows")
    joined = pairs.join(
        counts,
        (pairs["campaign_id"] == counts["fad_campaign_id"]) & pairs["objective"].eqNullSafe(counts["fcd_objective"]),
        "left",
    )
    return joined.select(
        "campaign_id", "objective", F.coalesce(F.col("error_rows"), F.lit(0)).cast("bigint").alias("error_rows")
    )


def errors_by_effective_status(tables, params) -> DataFrame:
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    return weighted_count(rows, ["fad_effective_status", "Error"])


def first_error_day(tables, params) -> DataFrame:
    """First and last update day of each label per normalised account, with its row count."""
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    rows = rows.where(F.col("fad_updated_at").isNotNull()).withColumn(
        "fad_ad_account_id", normalize_account_id(F.col("fad_ad_account_id"))
    )
    return rows.groupBy("fad_ad_account_id", "Error").agg(
        F.min("fad_updated_at").alias("first_day"),
        F.max("fad_updated_at").alias("last_day"),
        F.sum("weight").cast("bigint").alias("rows"),
    )


def label_messages(tables, params) -> DataFrame:
    """Distinct (label, message) pairs with their row count and distinct ads."""
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    return rows.groupBy("Error", "message").agg(
        F.sum("weight").cast("bigint").alias("rows"), F.count_distinct("fad_ad_id").alias("ads")
    )


def error_rate_by_account(tables, params) -> DataFrame:
    """Share of report rows with a label, per normalised account."""
    rows = scoped_rows(tables, params, feedback=True, pictures=False, campaigns=False, ownership="count")
    rows = rows.withColumn("fad_ad_account_id", normalize_account_id(F.col("fad_ad_account_id")))
    agg = rows.groupBy("fad_ad_account_id").agg(
        F.sum("weight").cast("bigint").alias("detail_rows"),
        F.sum(F.when(F.col("Error").isNotNull(), F.col("weight")).otherwise(F.lit(0))).cast("bigint").alias("error_rows"),
    )
    return agg.withColumn("error_share", F.col("error_rows").cast("double") / F.col("detail_rows").cast("double"))


def sampled_error_counts(tables, params, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Estimated error rows per label from an independent Bernoulli sample of report rows.

    Each report row is kept with probability ``fraction`` and each kept row counts
    ``1 / fraction``. The report rows of an ad and label are numbered, and a hash of (ad, label,
    number, seed) mapped to [0, 1) decides on each. So the same seed and input give the same output,
    however the input is split into files and tasks.
    """
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    rows = weighted_count(rows, ["fad_ad_id", "Error"], name="weight")
    copies = rows.select("Error", "fad_ad_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("weight"))).alias("_copy"))
    draw = F.pmod(F.xxhash64("fad_ad_id", "Error", "_copy", F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    kept = copies.where(draw < F.lit(fraction))
    return kept.groupBy("Error").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("count_estimate"))
