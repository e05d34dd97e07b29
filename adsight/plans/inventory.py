"""Scope, dimension and enrichment queries: the building blocks of the detail, exposed on their own.

The enrichment queries run over every ads row (no date or account filter) and keep every join
match, so they show exactly what each link of the join graph contributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.accounts import account_link, normalize_account_id
from adsight.operators import enrich
from adsight.params import ReportParams
from adsight.plans.scope import scoped_rows
from adsight.schemas import ADS


def recent_ads(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    return enrich.recent_ads(tables["ads"], params.cutoff).select(*ADS.columns)


def managed_account_ids(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich.managed_account_ids(tables["accounts"])


def managed_ads(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich.managed_ads(tables["ads"], tables["accounts"]).select(*ADS.columns)


def business_owners(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich.business_owners(tables["profiles"])


def account_ownership(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (account, manager, owner) links of every accounts row."""
    return enrich.account_ownership(tables["accounts"], tables["managers"], tables["profiles"]).distinct()


def account_owner_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per managed account id: distinct owners and distinct matched managers (0 when none)."""
    own = enrich.account_ownership(tables["accounts"], tables["managers"], tables["profiles"])
    managers = tables["managers"].select(F.col("id").alias("_mid")).distinct()
    own = own.join(managers, own["app_business_manager_id"] == managers["_mid"], "left")
    return own.groupBy("ad_account_id").agg(
        F.count_distinct("buid").alias("owners"), F.count_distinct("_mid").alias("managers")
    )


def ads_with_creatives(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ads row with its creative definition and application pictures, one row per match.

    Creative definitions add only their (equal) key, so they are joined as a match count and
    multiplied at the end; the picture rows are joined as rows.
    """
    ads = tables["ads"].select("ad_id", "adcreative_id")
    ads = ads.join(
        enrich.creative_matches(tables["creative_details"]).withColumnRenamed("adcreative_id", "_cd_key"),
        F.col("adcreative_id") == F.col("_cd_key"),
        "left",
    )
    pics = enrich.picture_rows(tables["app_ads"], tables["app_creatives"]).withColumnRenamed("ad_id", "_pic_ad_id")
    rows = ads.join(pics, F.col("ad_id") == F.col("_pic_ad_id"), "left")
    rows = rows.select(
        "ad_id", "adcreative_id", F.col("_cd_key").alias("facd_adcreative_id"), "fa_id", "fc_picture",
        enrich.weight_of("_n_creatives").alias("weight"),
    )
    return enrich.explode_weight(rows)


def ads_with_reviews(tables: dict[str, DataFrame]) -> DataFrame:
    reviews = enrich.ad_reviews(tables["reviews"]).select(
        F.col("object_id").alias("_object_id"),
        F.col("id").alias("far_id"),
        F.col("error_code").alias("far_error_code"),
        F.col("error_summary").alias("far_error_summary"),
        F.col("error_message").alias("far_error_message"),
        F.col("status").alias("far_status"),
        F.col("received_at").alias("far_received_at"),
    )
    ads = tables["ads"].select("ad_id")
    return ads.join(reviews, ads["ad_id"] == reviews["_object_id"], "left").drop("_object_id")


def ads_with_campaigns(tables: dict[str, DataFrame]) -> DataFrame:
    camp = tables["campaigns"].select(F.col("campaign_id").alias("_campaign_id"), F.col("objective").alias("fcd_objective"))
    ads = tables["ads"].select("ad_id", "campaign_id")
    return ads.join(camp, ads["campaign_id"] == camp["_campaign_id"], "left").drop("_campaign_id")


def ads_with_owners(tables: dict[str, DataFrame]) -> DataFrame:
    own = enrich.account_ownership(tables["accounts"], tables["managers"], tables["profiles"])
    own = own.withColumnRenamed("ad_account_id", "_own_account")
    ads = tables["ads"].select("ad_id", "ad_account_id")
    return ads.join(own, ads["ad_account_id"] == own["_own_account"], "left").select(
        "ad_id", "ad_account_id", "app_business_manager_id", "business_manager_id", "bid", "buid"
    )


def normalized_accounts(tables: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw account id of ads or accounts with its normalised form."""
    ids = (
        tables["ads"].select(F.col("ad_account_id").alias("raw_account_id"))
        .union(tables["accounts"].select(F.col("ad_account_id").alias("raw_account_id")))
        .where(F.col("raw_account_id").isNotNull())
        .distinct()
    )
    return ids.select("raw_account_id", normalize_account_id(F.col("raw_account_id")).alias("ad_account_id"))


def account_links(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """One console link per normalised account and business manager of the report."""
    rows = scoped_rows(tables, params, feedback=False, pictures=False, campaigns=False, ownership="rows")
    account = normalize_account_id(F.col("fad_ad_account_id"))
    return rows.select(
        account.alias("fad_ad_account_id"),
        "business_manager_id",
        account_link(account, F.col("business_manager_id"), params.link_base, params.link_suffix).alias("ad_acc_link"),
    ).distinct()


def ads_without_pictures(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    rows = scoped_rows(tables, params, feedback=False, pictures=True, campaigns=False, ownership="count")
    return rows.groupBy("fad_ad_id").agg(F.count("fc_picture").alias("_pictures")).where(F.col("_pictures") == 0).select("fad_ad_id")


def detail_fanout_by_ad(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Per ad of the detail: its detail rows and its ads versions in scope.

    With every join folded into the weight, each scope row is exactly one ads row, so the row
    count is the version count and the summed weight is the detail row count.
    """
    rows = scoped_rows(tables, params, feedback=False, pictures=False, campaigns=False, ownership="count")
    return rows.groupBy("fad_ad_id").agg(
        F.sum("weight").cast("bigint").alias("detail_rows"), F.count(F.lit(1)).alias("versions")
    )


def owner_portfolio(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    rows = scoped_rows(tables, params, feedback=False, pictures=False, campaigns=False, ownership="rows")
    rows = rows.where(F.col("buid").isNotNull())
    return rows.groupBy("buid").agg(
        F.count_distinct("fad_ad_account_id").alias("accounts"),
        F.count_distinct("fad_ad_id").alias("ads"),
        F.sum("weight").cast("bigint").alias("detail_rows"),
    )


def reviewed_ads_without_label(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Ads of the feedback detail with ad-level reviews but no parsed label on any row."""
    rows = scoped_rows(tables, params, feedback=True, pictures=False, campaigns=False, ownership="count")
    unlabelled = rows.groupBy("fad_ad_id").agg(F.count("Error").alias("_labelled")).where(F.col("_labelled") == 0)
    reviews = enrich.review_matches(tables["reviews"])
    return unlabelled.join(reviews, unlabelled["fad_ad_id"] == reviews["object_id"], "inner").select(
        "fad_ad_id", F.col("_n_reviews").alias("reviews")
    )


def review_error_codes(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich.ad_reviews(tables["reviews"]).groupBy("error_code", "error_summary").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("object_id").alias("ads")
    )


def unmanaged_ads(tables: dict[str, DataFrame]) -> DataFrame:
    return enrich.unmanaged_ads(tables["ads"], tables["accounts"]).groupBy("ad_account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ad_id").alias("ads")
    )
