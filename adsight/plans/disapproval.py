"""Predicting which new ads will be disapproved, from how older ones fared.

A logistic regression is fitted on the cluster to ads created before the newest weeks, and scores those
created since. It sees what is known when an ad is made: the texts and kind of its creative, its campaign's
settings, and how often the account's other ads were disapproved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.params import ReportParams
from adsight.sinks.publish import ensure_checkpoint_dir

DISAPPROVED = "DISAPPROVED"
KINDS = ["object_type", "call_to_action_type", "objective", "special_ad_category", "buying_type", "video"]
FOLDS = 5
#: An account's share counts as if this many more ads of the usual share were known.
USUAL_ADS = 20


def _last(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The newest version of each ``key``; ties are settled by the other columns, so the choice is repeatable."""
    return df.groupBy(key).agg(F.max(F.struct("updated_at", *columns)).alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in columns])


def ad_outcomes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each ad: whether any version was disapproved, beside what was known of its first version."""
    first = F.min(F.struct("updated_at", "ad_account_id", "adcreative_id", "campaign_id")).alias("_first")
    ads = tables["ads"].groupBy("ad_id").agg(
        F.min("created_date").alias("created_date"), F.coalesce(F.bool_or(F.col("effective_status") == DISAPPROVED), F.lit(False)).alias("disapproved"), first
    ).select("ad_id", "created_date", "disapproved", "_first.*").drop("updated_at")
    creatives = _last(tables["creative_details"], "adcreative_id", ["title", "message", "object_type", "call_to_action_type", "video_id"])
    shown = _last(tables["app_creatives"].where("creative_id is not null"), "creative_id", ["headline", "message"]).select(
        F.col("creative_id").alias("adcreative_id"), "headline", F.col("message").alias("shown_message")
    )
    campaigns = _last(tables["campaigns"], "campaign_id", ["objective", "special_ad_category", "buying_type"])
    rows = ads.join(creatives, "adcreative_id", "left").join(shown, "adcreative_id", "left").join(campaigns, "campaign_id", "left")
    text = F.concat_ws(" ", "title", F.coalesce("message", "shown_message"), "headline")
    return rows.withColumns({"text": text, "video": F.col("video_id").isNotNull().cast("string")}).select(
        "ad_id", "ad_account_id", "created_date", "disapproved", "text", *KINDS
    )


def _with_history(ads: DataFrame, usual: float) -> DataFrame:
    """``history``: the share of disapproved ads in the account's ``known`` ones. A known ad looks only at those of other folds, so never at itself."""
    fold = F.pmod(F.xxhash64("ad_id"), F.lit(FOLDS))
    ads = ads.withColumn("fold", F.when(F.col("known"), fold).otherwise(-1))
    counts = ads.where("known").groupBy("ad_account_id", "fold").agg(F.count(F.lit(1)).alias("own"), F.count_if("disapproved").alias("own_bad"))
    totals = counts.groupBy("ad_account_id").agg(F.sum("own").alias("all"), F.sum("own_bad").alias("all_bad"))
    rows = ads.join(totals, "ad_account_id", "left").join(counts, ["ad_account_id", "fold"], "left")
    seen, bad = (F.coalesce(F.col(a), F.lit(0)) - F.coalesce(F.col(b), F.lit(0)) for a, b in [("all", "own"), ("all_bad", "own_bad")])
    return rows.withColumn("history", (bad + USUAL_ADS * usual) / (seen + USUAL_ADS)).drop("fold", "own", "own_bad", "all", "all_bad")


def disapproval_risk(tables: dict[str, DataFrame], params: ReportParams, new_days: int = 30) -> DataFrame:
    """Every ad created in the ``new_days`` up to the report date, or later, with its ``risk`` of being disapproved.

    ``disapproved`` tells whether it was so far; no prediction uses it. Where older ads were never, or
    always, disapproved, there is nothing to learn and every risk is their share, or NULL without any.
    """
    since = params.as_of - dt.timedelta(days=new_days)
    ads = ad_outcomes(tables).where(F.col("created_date").isNotNull()).withColumn("known", F.col("created_date") < F.lit(since))
    ensure_checkpoint_dir(ads.sparkSession)
    ads = ads.checkpoint()
    usual = ads.where("known").agg(F.avg(F.col("disapproved").cast("int"))).first()[0]
    result = ["ad_id", "ad_account_id", "created_date", "risk", "disapproved"]
    if usual in (None, 0.0, 1.0):
        return ads.where(~F.col("known")).withColumn("risk", F.lit(usual).cast("double")).select(*result)

    rows = _with_history(ads, usual).withColumn("label", F.col("disapproved").cast("double"))
    steps = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="word_features", numFeatures=1 << 14, binary=True),
        FeatureHasher(inputCols=KINDS, outputCol="kind_features", numFeatures=1 << 10),
        VectorAssembler(inputCols=["word_features", "kind_features", "history"], outputCol="features"),
        LogisticRegression(regParam=0.02, maxIter=50),
    ])
    model = steps.fit(rows.where("known"))
    return model.transform(rows.where(~F.col("known"))).withColumn("risk", vector_to_array("probability")[1]).select(*result)
