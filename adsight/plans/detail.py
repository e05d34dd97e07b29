"""Row-level reports: the ad detail, its feedback split, the linked review report and lookups.

These materialise every joined row (the reports are what a user browses), so the deferred
fan-out weight is exploded as the last step, after every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.accounts import account_link, normalize_account_id
from adsight.operators import enrich
from adsight.operators.enrich import explode_weight
from adsight.params import ReportParams
from adsight.plans.scope import scoped_rows
from adsight.schemas import CAMPAIGNS, DETAIL_COLUMNS, FEEDBACK_COLUMNS, REPORT_COLUMNS


def ad_detail(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Recent ads of managed accounts with picture, review fan-out, objective, manager and owner."""
    rows = scoped_rows(tables, params, feedback=False)
    return explode_weight(rows).select(*DETAIL_COLUMNS)


def ad_feedback(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """The detail with ``Error`` and ``message`` parsed from the review feedback of each row.

    The feedback is parsed once per ads row, before the fan-out joins.
    """
    rows = scoped_rows(tables, params, feedback=True)
    return explode_weight(rows).select(*FEEDBACK_COLUMNS)


def with_report_columns(df: DataFrame, params: ReportParams) -> DataFrame:
    """Normalise the account id and add the per-account console link."""
    account = normalize_account_id(F.col("fad_ad_account_id"))
    return df.withColumn("fad_ad_account_id", account).withColumn(
        "ad_acc_link",
        account_link(F.col("fad_ad_account_id"), F.col("business_manager_id"), params.link_base, params.link_suffix),
    )


def review_report(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """The linked error report that feeds every count: feedback detail, normalised account, link."""
    rows = with_report_columns(scoped_rows(tables, params, feedback=True), params)
    return explode_weight(rows).select(*REPORT_COLUMNS)


def error_rows(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Report rows that carry an error label (an empty label counts); owners not required."""
    rows = with_report_columns(scoped_rows(tables, params, errors_only=True), params)
    return explode_weight(rows).select(*REPORT_COLUMNS)


# Campaign columns carried into the wide relation: all but the join key.
WIDE_CAMPAIGN_COLUMNS = [c for c in CAMPAIGNS.columns if c != "campaign_id"]


def ad_wide(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Every column of every joined table, prefixed by its table, for recent managed ads.

    81 columns: 13 ``fad_`` (ads), 9 ``fa_`` (application ads), 16 ``facd_`` (creative
    definitions), 19 ``fc_`` (application creatives), 11 ``far_`` (ad-level reviews), 10 ``fcd_``
    (campaigns), then ``buid``, ``bid`` and ``business_manager_id``. All joins are materialised here
    because each contributes columns; it is the relation the detail narrows to 14 columns.
    """
    fad = enrich.with_prefix(enrich.recent_ads(tables["ads"], params.cutoff), "fad")
    facd = enrich.with_prefix(tables["creative_details"], "facd")
    fa = enrich.with_prefix(tables["app_ads"], "fa")
    fc = enrich.with_prefix(tables["app_creatives"], "fc")
    far = enrich.with_prefix(enrich.ad_reviews(tables["reviews"]), "far")
    fcd = enrich.with_prefix(tables["campaigns"], "fcd", ["campaign_id", *WIDE_CAMPAIGN_COLUMNS])
    own = enrich.account_ownership(tables["accounts"], tables["managers"], tables["profiles"]).select(
        F.col("ad_account_id").alias("_own_account"), "buid", "bid", "business_manager_id"
    )
    pictures = fa.join(fc, F.col("fa_id") == F.col("fc_ad_id"), "left")
    # The inner join with ownership rows is also the managed-account filter (see scope.py). The joins keyed by
    # the ad id come last and share one shuffle: the rows that pictures and reviews multiply aren't shuffled again.
    wide = (
        fad.join(own, F.col("fad_ad_account_id") == F.col("_own_account"), "inner")
        .join(fcd, F.col("fad_campaign_id") == F.col("fcd_campaign_id"), "left")
        .join(facd, F.col("fad_adcreative_id") == F.col("facd_adcreative_id"), "left")
        .join(far, F.col("fad_ad_id") == F.col("far_object_id"), "left")
        .join(pictures, F.col("fad_ad_id") == F.col("fa_ad_id"), "left")
    )
    return wide.select(
        *fad.columns, *fa.columns, *facd.columns, *fc.columns, *far.columns,
        *[f"fcd_{c}" for c in WIDE_CAMPAIGN_COLUMNS], "buid", "bid", "business_manager_id",
    )


def lookup_ad(detail: DataFrame, ad_id: str) -> DataFrame:
    """Detail rows of one ad by exact id; the empty string matches no real id."""
    return detail.where(F.col("fad_ad_id") == F.lit(str(ad_id)))


def lookup_account(detail: DataFrame, account_id: str) -> DataFrame:
    """Detail rows of one account by its exact, unnormalised id."""
    return detail.where(F.col("fad_ad_account_id") == F.lit(str(account_id)))
