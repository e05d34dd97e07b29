"""Approximate reports for very large report tables.

Distinct ads use HyperLogLog++ sketches (``approx_count_distinct``), which merge across partitions
in constant memory per group; quantiles use Spark's Greenwald-Khanna summaries
(``percentile_approx``). Label frequencies need no sketch: labels are few, and a grouped count with
partial aggregation is as cheap as a sketch while being exact, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.operators.counts import require_keys, weighted_count
from adsight.params import ReportParams
from adsight.plans.errors import A3_KEYS, owner_error_cells
from adsight.plans.scope import scoped_rows

# Size of the distinct-count sketches: exact for small groups, and well inside 5% for large ones.
SKETCH_BITS = 14

# Rank accuracy of the quantile summaries: a rank error of at most 1/10000 of the values.
QUANTILE_ACCURACY = 10000


def approx_distinct_ads_by_label(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    return rows.groupBy("Error").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fad_ad_id", SKETCH_BITS)).cast("double").alias("ads_estimate")
    )


def approx_error_ads_by_owner(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="rows")
    return rows.where(F.col("buid").isNotNull()).groupBy("buid").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fad_ad_id", SKETCH_BITS)).cast("double").alias("ads_estimate")
    )


def approx_error_quantiles_by_owner(tables: dict[str, DataFrame], params: ReportParams) -> DataFrame:
    """Median and 90th percentile of each owner's per-account error rows."""
    per_account = weighted_count(require_keys(owner_error_cells(tables, params), A3_KEYS), A3_KEYS)
    q = F.percentile_approx("ErrorCount", [0.5, 0.9], QUANTILE_ACCURACY)
    return per_account.groupBy("buid").agg(F.count(F.lit(1)).alias("accounts"), q.alias("_q")).select(
        "buid", "accounts", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90")
    )


def approx_top_error_labels(tables: dict[str, DataFrame], params: ReportParams, min_share: float = 0.01) -> DataFrame:
    """Labels holding at least ``min_share`` of all labelled report rows, with their row counts.

    The total is summed over the counts, one row for each label, so the report is joined once.
    """
    rows = scoped_rows(tables, params, errors_only=True, pictures=False, campaigns=False, ownership="count")
    counts = weighted_count(rows, ["Error"], name="count_estimate")
    total = F.sum("count_estimate").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("count_estimate") >= min_share * F.col("_total")).select(
        "Error", F.col("count_estimate").cast("double").alias("count_estimate")
    )
