"""Scope filters, dimensions and join fan-out of the ad detail.

The detail joins each ad row to creative definitions, application pictures, ad-level reviews,
campaigns and the account's managers and owners. Every join is a left equi-join that multiplies
rows by its number of matches and deduplicates nothing, so an ad with two pictures and three
reviews yields six detail rows. NULL keys never match and ids compare as exact text.

Two of those joins (creative definitions and reviews) contribute no output column: they only
multiply rows. They are therefore joined as per-key match counts, one row per key, and the rows
are multiplied at the very end (``explode_weight``) or, for counts, never materialised at all
(``sum`` of the weight). The wide ad rows, whose feedback text runs to kilobytes, are shuffled
at their original multiplicity instead of once per fan-out copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsight.functions.json_text import with_single_document
from adsight.functions.owners import OWNER_ROLE, first_user

AD_LEVEL = "AD"


def with_prefix(df: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """Rename every column (or ``columns``, in that order) to ``<prefix>_<name>`` before a join."""
    return df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in (columns or df.columns)])


def recent_ads(ads: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ads created on or after ``cutoff``; no upper bound, NULL dates dropped.

    The comparison is against a literal, so it reaches the Parquet scan as a pushed filter
    (and prunes partitions when ads are stored partitioned by ``created_date``).
    """
    return ads.where(F.col("created_date") >= F.lit(cutoff))


def managed_account_ids(accounts: DataFrame) -> DataFrame:
    return accounts.select("ad_account_id").where(F.col("ad_account_id").isNotNull()).distinct()


def managed_ads(ads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ads whose account id equals some managed account id exactly; each ad row once."""
    ids = accounts.select(F.col("ad_account_id").alias("_managed_id"))
    return ads.join(ids, ads["ad_account_id"] == ids["_managed_id"], "left_semi")


def unmanaged_ads(ads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ads with a non-NULL account id that no managed account has."""
    ids = accounts.select(F.col("ad_account_id").alias("_managed_id"))
    return ads.where(F.col("ad_account_id").isNotNull()).join(
        ids, ads["ad_account_id"] == ids["_managed_id"], "left_anti"
    )


def ad_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews of ads: ``level`` exactly ``AD`` (``ad`` and ``AD_SET`` are other levels)."""
    return reviews.where(F.col("level") == F.lit(AD_LEVEL))


def business_owners(profiles: DataFrame) -> DataFrame:
    """Profiles whose first listed user is the owner, with that user's id as ``buid``.

    The list is parsed once per profile; role and id leave through a one-element generator so the
    owner filter is not pushed below it (which would parse the list again).
    """
    staged = with_single_document(
        profiles.select("id", "name", "brand_name", "business_user_ids"), "business_user_ids", "array<string>", "_users"
    )
    staged = staged.withColumn("_first", first_user(F.col("business_user_ids"), F.col("_users")))
    pair = F.struct(F.col("_first")["role"].alias("role"), F.col("_first")["business_user_id"].alias("buid"))
    return staged.select("id", "name", "brand_name", F.inline(F.array(pair))).where(F.col("role") == F.lit(OWNER_ROLE))


def account_ownership(accounts: DataFrame, managers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every accounts row with its business manager and owner, one row per match.

    Left joins: an account without manager, or a manager without owner profile, keeps its row
    with NULLs. Repeated account, manager or profile rows multiply, as in the detail.
    """
    owners = business_owners(profiles).select(F.col("id").alias("bid"), "buid")
    mgr = managers.select(
        F.col("id").alias("_manager_id"), "business_manager_id", F.col("app_business_id").alias("_business_id")
    )
    return (
        accounts.select("ad_account_id", "app_business_manager_id")
        .join(mgr, F.col("app_business_manager_id") == F.col("_manager_id"), "left")
        .join(owners, F.col("_business_id") == F.col("bid"), "left")
        .select("ad_account_id", "app_business_manager_id", "business_manager_id", "bid", "buid")
    )


def match_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL ``key`` as ``(key, name)``; partial aggregation runs before the shuffle."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def creative_matches(creative_details: DataFrame) -> DataFrame:
    return match_counts(creative_details, "adcreative_id", "_n_creatives")


def review_matches(reviews: DataFrame) -> DataFrame:
    return match_counts(ad_reviews(reviews), "object_id", "_n_reviews")


def campaign_matches(campaigns: DataFrame) -> DataFrame:
    return match_counts(campaigns, "campaign_id", "_n_campaigns")


def picture_rows(app_ads: DataFrame, app_creatives: DataFrame) -> DataFrame:
    """Application ad records with their creatives' pictures: ``(ad_id, fa_id, fc_picture)``.

    ``app_creatives.ad_id`` refers to the surrogate ``app_ads.id``, not to the external ad id.
    A record without creatives keeps one row with a NULL picture.
    """
    fa = app_ads.select("ad_id", F.col("id").alias("fa_id")).where(F.col("ad_id").isNotNull())
    fc = app_creatives.select(F.col("ad_id").alias("_fc_ad_id"), F.col("picture").alias("fc_picture"))
    return fa.join(fc, F.col("fa_id") == F.col("_fc_ad_id"), "left").select("ad_id", "fa_id", "fc_picture")


def picture_matches(app_ads: DataFrame, app_creatives: DataFrame) -> DataFrame:
    """Per external ad id, the number of (application record, creative) rows it joins to.

    A record contributes its creative count, or 1 when it has none; the creatives are counted per
    record before joining, so no picture rows are materialised.
    """
    fa = app_ads.select("ad_id", F.col("id").alias("fa_id")).where(F.col("ad_id").isNotNull())
    per_record = match_counts(app_creatives, "ad_id", "_n_fc").withColumnRenamed("ad_id", "_fc_ad_id")
    return (
        fa.join(per_record, F.col("fa_id") == F.col("_fc_ad_id"), "left")
        .groupBy("ad_id")
        .agg(F.sum(F.coalesce(F.col("_n_fc"), F.lit(1))).alias("_n_pictures"))
    )


def weight_of(*counts: str) -> Column:
    """Product of match counts, each 1 when its join found nothing (a left join keeps the row)."""
    w = F.lit(1).cast("bigint")
    for c in counts:
        w = w * F.coalesce(F.col(c), F.lit(1)).cast("bigint")
    return w


def explode_weight(df: DataFrame, weight: str = "weight") -> DataFrame:
    """Repeat each row ``weight`` times: the deferred fan-out of the count-only joins."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(weight)))).drop("_copy", weight)
