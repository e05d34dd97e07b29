"""The reviewed-ads scope: recent ads of managed accounts, with their join fan-out as a weight.

``scoped_rows`` is the one relation every report starts from. Each row is an ads row that passed
the look-back and managed-account filters, carrying the ``fad_*`` columns, optionally the parsed
feedback, optionally the joined picture, campaign objective and ownership rows, and a ``weight``:
the number of detail rows it stands for through the joins that were not materialised. The ad
detail repeats every row ``weight`` times; counts sum the weight instead, so fan-out never has to
be materialised for a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.feedback import parse_feedback
from adsight.operators import enrich
from adsight.params import ReportParams

# ads columns as they appear in the reports.
AD_FIELDS = {
    "ad_id": "fad_ad_id",
    "ad_account_id": "fad_ad_account_id",
    "campaign_id": "fad_campaign_id",
    "adset_id": "fad_adset_id",
    "adcreative_id": "fad_adcreative_id",
    "status": "fad_status",
    "effective_status": "fad_effective_status",
    "preview_shareable_link": "fad_preview_shareable_link",
    "ad_review_feedback": "fad_ad_review_feedback",
}


def resolve_params(tables: dict[str, DataFrame], params: ReportParams | None) -> ReportParams:
    """Fix ``as_of``: when unset, the newest ``created_date`` of the ads table.

    This is one scalar aggregate collected to the driver; the resolved date then enters every
    plan as a literal, which keeps the look-back filter pushed down to the scan.
    """
    params = params or ReportParams()
    if params.as_of is not None:
        return params
    newest = tables["ads"].agg(F.max("created_date").alias("d")).first()["d"]
    if newest is None:
        raise ValueError("ads holds no created_date; pass as_of explicitly")
    return params.with_as_of(newest)


ACCOUNT_SALTS = 16

# What the ads are joined with, made from the other eight tables.
SIDES = {
    "ownership": lambda t: enrich.account_ownership(t["accounts"], t["managers"], t["profiles"]),
    "creative_matches": lambda t: enrich.creative_matches(t["creative_details"]),
    "objectives": lambda t: t["campaigns"].select(F.col("campaign_id").alias("_campaign_id"), F.col("objective").alias("fcd_objective")),
    "campaign_matches": lambda t: enrich.campaign_matches(t["campaigns"]),
    "review_matches": lambda t: enrich.review_matches(t["reviews"]),
    "picture_rows": lambda t: enrich.picture_rows(t["app_ads"], t["app_creatives"]).drop("fa_id"),
    "picture_matches": lambda t: enrich.picture_matches(t["app_ads"], t["app_creatives"]),
}


def side(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One of the ``SIDES``: as ``tables`` hold it where it was made before, else made now."""
    return tables[name] if name in tables else SIDES[name](tables)


def scoped_ads(tables: dict[str, DataFrame], params: ReportParams, managed: bool = True) -> DataFrame:
    """Ads created within the look-back, renamed to ``fad_*``; with ``managed``, only managed accounts."""
    ads = enrich.recent_ads(tables["ads"], params.cutoff)
    if managed:
        ads = enrich.managed_ads(ads, tables["accounts"])
    return ads.select(
        *[F.col(src).alias(dst) for src, dst in AD_FIELDS.items()],
        F.to_date(F.col("updated_at")).alias("fad_updated_at"),
    )


def scoped_rows(
    tables: dict[str, DataFrame],
    params: ReportParams,
    *,
    feedback: bool = True,
    errors_only: bool = False,
    pictures: bool = True,
    campaigns: bool = True,
    ownership: str = "rows",
) -> DataFrame:
    """Weighted scope rows.

    ``pictures`` / ``campaigns``: join the application pictures / campaign rows (adding
    ``fc_picture`` / ``fcd_objective``) or fold their match count into the weight.
    ``ownership``: ``"rows"`` joins every account, manager and owner match (adding ``buid``,
    ``bid``, ``business_manager_id``), ``"count"`` folds their number into the weight, and
    ``"none"`` leaves it, and the managed-account filter, to the caller, who must inner-join the
    ownership rows to stay exact.
    ``errors_only`` keeps rows whose parsed label is not NULL, before any join.
    """
    # The managed-account filter and the ownership join share one key. Every managed ad has at
    # least one accounts row, so an inner join with the ownership rows (or with their count per
    # account) is exactly the filter followed by the left joins through accounts, managers and
    # owners: one join on the account id instead of two. With ``ownership="none"`` the caller's
    # inner join with ownership rows applies the filter.
    rows = scoped_ads(tables, params, managed=False)
    if feedback or errors_only:
        rows = parse_feedback(rows, "fad_ad_review_feedback")
    if errors_only:
        rows = rows.where(F.col("Error").isNotNull())

    weights = []
    if ownership == "rows":
        own = side(tables, "ownership")
        own = own.select(F.col("ad_account_id").alias("_own_account"), "buid", "bid", "business_manager_id")
        rows = rows.join(own, F.col("fad_ad_account_id") == F.col("_own_account"), "inner").drop("_own_account")
    elif ownership == "count":
        own = side(tables, "ownership")
        own = enrich.match_counts(own, "ad_account_id", "_n_owners").withColumnRenamed("ad_account_id", "_own_account")
        # One account can hold a large part of all ads. Its counts are repeated under each salt, so that
        # its ads spread over as many tasks.
        own = own.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_SALTS - 1))))
        salt = F.pmod(F.hash("fad_ad_id"), F.lit(ACCOUNT_SALTS))
        rows = rows.join(own, (F.col("fad_ad_account_id") == F.col("_own_account")) & (salt == F.col("_salt")), "inner").drop("_own_account", "_salt")
        weights.append("_n_owners")
    elif ownership != "none":
        raise ValueError(f"unknown ownership mode {ownership!r}")

    weights += ["_n_creatives", "_n_reviews"]
    rows = rows.join(
        side(tables, "creative_matches"),
        F.col("fad_adcreative_id") == F.col("adcreative_id"),
        "left",
    ).drop("adcreative_id")

    if campaigns:
        camp = side(tables, "objectives")
        rows = rows.join(camp, F.col("fad_campaign_id") == F.col("_campaign_id"), "left").drop("_campaign_id")
    else:
        camp = side(tables, "campaign_matches")
        rows = rows.join(camp, F.col("fad_campaign_id") == F.col("campaign_id"), "left").drop("campaign_id")
        weights.append("_n_campaigns")

    # The two joins keyed by the ad id come last and share one shuffle; the picture rows they add are
    # never shuffled again.
    reviews = side(tables, "review_matches")
    rows = rows.join(reviews, F.col("fad_ad_id") == F.col("object_id"), "left").drop("object_id")

    if pictures:
        pics = side(tables, "picture_rows")
        rows = rows.join(pics, F.col("fad_ad_id") == F.col("ad_id"), "left").drop("ad_id")
    else:
        pics = side(tables, "picture_matches")
        rows = rows.join(pics, F.col("fad_ad_id") == F.col("ad_id"), "left").drop("ad_id")
        weights.append("_n_pictures")

    return rows.withColumn("weight", enrich.weight_of(*weights)).drop(*weights)
