"""What to repair, and how long repairs take: the worklist of broken ads and the history of their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.functions.accounts import normalize_account_id
from adsight.functions.feedback import parse_feedback
from adsight.operators import enrich
from adsight.operators.versions import current_rows, numbered_moments
from adsight.params import ReportParams
from adsight.sinks.publish import ensure_checkpoint_dir

# Moments of one ad that are searched for runs together.
SLICE = 1 << 16


def error_worklist(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Ads whose current version carries an error label, once per owner.

    The other joins of the report only repeat its rows, so they are left out. An outdated version
    counts for nothing, and neither does the look-back when versions are compared.
    """
    rows = parse_feedback(enrich.recent_ads(tables["ads"], params.cutoff), "ad_review_feedback").where(F.col("Error").isNotNull())
    rows = current_rows(rows, tables["ads"])
    owners = enrich.account_ownership(tables["accounts"], tables["managers"], tables["profiles"])
    owners = owners.select(F.col("ad_account_id").alias("_account"), "buid").distinct()
    return rows.join(owners, F.col("ad_account_id") == F.col("_account")).select(
        "buid",
        normalize_account_id(F.col("ad_account_id")).alias("fad_ad_account_id"),
        F.col("ad_id").alias("fad_ad_id"),
        F.col("preview_shareable_link").alias("fad_preview_shareable_link"),
        F.col("status").alias("fad_status"),
        F.col("effective_status").alias("fad_effective_status"),
        "Error",
        "message",
        F.to_date("updated_at").alias("fad_updated_at"),
    ).distinct()


def error_episodes(ads: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """Unbroken runs of an error label over the moments at which an ad was captured.

    ``started_at`` is the first moment of a run and ``ended_at`` the ad's next moment after it, NULL while
    the error stands. Runs are found within slices of ``slice_size`` numbered moments; only those that
    touch the edge of a slice are then joined, so an ad with very many moments spreads over tasks.
    """
    ensure_checkpoint_dir(ads.sparkSession)
    versions = ads.where(F.col("updated_at").isNotNull())
    moments = numbered_moments(versions)
    labels = parse_feedback(versions.select("ad_id", "updated_at", "ad_review_feedback"), "ad_review_feedback")
    labels = labels.where(F.col("Error").isNotNull()).select("ad_id", "updated_at", "Error").distinct().join(moments, ["ad_id", "updated_at"])

    run = ["ad_id", "Error"]
    labels = labels.withColumn("slice", F.floor(F.col("moment") / slice_size))
    place = F.row_number().over(Window.partitionBy(*run, "slice").orderBy("moment"))
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), F.min("started_at").alias("started_at")]
    pieces = labels.select(*run, "slice", (F.col("moment") - place).alias("same"), F.col("moment").alias("first"), F.col("moment").alias("last"), F.col("updated_at").alias("started_at"))
    pieces = pieces.groupBy(*run, "slice", "same").agg(*ends).drop("slice", "same").checkpoint()

    at_edge = (F.col("first") % slice_size == 0) | ((F.col("last") + 1) % slice_size == 0)
    in_time = Window.partitionBy(*run).orderBy("first")
    edges = pieces.where(at_edge).withColumn("new", F.coalesce((F.lag("last").over(in_time) + 1 != F.col("first")).cast("int"), F.lit(1)))
    joined = edges.withColumn("same", F.sum("new").over(in_time)).groupBy(*run, "same").agg(*ends).drop("same")
    runs = pieces.where(~at_edge).unionByName(joined)

    after = moments.select("ad_id", (F.col("moment") - 1).alias("last"), F.col("updated_at").alias("ended_at"))
    return runs.join(after, ["ad_id", "last"], "left").select(*run, "started_at", "ended_at")
