"""Comparing two extracts of the warehouse: which error labels and which ads' errors came or went.

An extract is its ``ads`` and ``accounts``, looked at with its own report date. Both comparisons mark
the rows of each extract and aggregate them together once, instead of joining the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.functions.feedback import parse_feedback
from adsight.operators import enrich
from adsight.operators.versions import current_rows
from adsight.params import ReportParams


def extract_date(ads: DataFrame):
    """The last day that an extract names, hence the day it was taken; None for an empty one."""
    days = [F.max(F.to_date(c)) for c in ("created_date", "edited_at", "updated_at")]
    return ads.agg(F.greatest(*days).alias("day")).first()["day"]


def _labelled(ads: DataFrame, accounts: DataFrame, params: ReportParams, current: bool = False) -> DataFrame:
    """``ad_id`` and ``Error`` of recent managed ads rows; with ``current``, only of those that no other row outdates."""
    rows = enrich.recent_ads(ads, params.cutoff)
    if current:
        rows = current_rows(rows, ads)
    rows = enrich.managed_ads(rows, accounts)
    return parse_feedback(rows.select("ad_id", "ad_review_feedback"), "ad_review_feedback").select("ad_id", "Error")


def _marked(later: DataFrame, earlier: DataFrame) -> DataFrame:
    return later.withColumn("later", F.lit(True)).unionByName(earlier.withColumn("later", F.lit(False)))


def label_catalogue_drift(later: tuple[DataFrame, DataFrame, ReportParams], earlier: tuple[DataFrame, DataFrame, ReportParams]) -> DataFrame:
    """Labels that only one extract holds, with the number of distinct ads that carry them there.

    Each extract is given as its ads, its accounts and its parameters.
    """
    rows = _marked(_labelled(*later), _labelled(*earlier)).where(F.col("Error").isNotNull()).distinct()
    labels = rows.groupBy("Error").agg(F.count_if("later").alias("now"), F.count_if(~F.col("later")).alias("before"))
    return labels.where((F.col("now") == 0) | (F.col("before") == 0)).select(
        "Error", F.when(F.col("before") == 0, "appeared").otherwise("vanished").alias("change"), (F.col("now") + F.col("before")).alias("ads")
    )


def error_changes(later: tuple[DataFrame, DataFrame, ReportParams], earlier: tuple[DataFrame, DataFrame, ReportParams]) -> DataFrame:
    """Ads' labels that only one extract holds: ``new``, ``cleared``, or ``gone`` where the later one has no row of the ad.

    Only current rows count in each extract.
    """
    now = _labelled(*later, current=True)
    pairs = _marked(now, _labelled(*earlier, current=True)).where(F.col("Error").isNotNull())
    pairs = pairs.groupBy("ad_id", "Error").agg(F.bool_or("later").alias("now"), F.bool_and("later").alias("only_now"))
    changed = pairs.where(F.col("only_now") | ~F.col("now"))
    kept = now.select(F.col("ad_id").alias("_kept")).distinct()
    change = F.when(F.col("now"), "new").when(F.col("_kept").isNotNull(), "cleared").otherwise("gone")
    return changed.join(kept, F.col("ad_id") == F.col("_kept"), "left").select("ad_id", "Error", change.alias("change"))
