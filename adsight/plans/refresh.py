"""The whole dashboard run: build, write and publish its nine report tables at once.

The nine tables share one join pass. The weighted scope (every in-scope ads row with parsed
feedback, picture, objective and ownership rows, and its deferred fan-out weight) is written first
into the work area; that written table cuts the lineage, and every report is then a cheap pass
over it: row reports repeat rows by their weight, counts sum the weight. Nothing is published until
all nine writes have committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.operators.counts import ordered, require_keys, weighted_count
from adsight.operators.enrich import explode_weight
from adsight.params import ReportParams
from adsight.plans.detail import lookup_account, lookup_ad, with_report_columns
from adsight.plans.errors import A1_KEYS, A2_KEYS, A3_KEYS, A4_KEYS
from adsight.plans.scope import scoped_rows
from adsight.schemas import DETAIL_COLUMNS, FEEDBACK_COLUMNS, REPORT_COLUMNS
from adsight.sinks import publish

REPORT_NAMES = (
    "ad_detail", "lookup_ad", "lookup_account", "ad_feedback", "review_report",
    "errors_by_owner_account_label", "errors_by_day", "errors_by_owner_account", "errors_by_owner",
)


def reports_from_scope(scope: DataFrame, params: ReportParams) -> dict[str, DataFrame]:
    """The nine report tables derived from a weighted scope with feedback and every join."""
    detail = explode_weight(scope).select(*DETAIL_COLUMNS)
    linked = with_report_columns(scope, params)
    labelled = linked.where(F.col("Error").isNotNull())
    return {
        "ad_detail": detail,
        "lookup_ad": lookup_ad(detail, params.ad_id),
        "lookup_account": lookup_account(detail, params.account_id),
        "ad_feedback": explode_weight(scope).select(*FEEDBACK_COLUMNS),
        "review_report": explode_weight(linked).select(*REPORT_COLUMNS),
        "errors_by_owner_account_label": ordered(weighted_count(require_keys(labelled, A1_KEYS), A1_KEYS), A1_KEYS),
        "errors_by_day": ordered(weighted_count(require_keys(labelled, A2_KEYS), A2_KEYS), A2_KEYS),
        "errors_by_owner_account": ordered(weighted_count(require_keys(labelled, A3_KEYS), A3_KEYS), A3_KEYS),
        "errors_by_owner": ordered(weighted_count(require_keys(labelled, A4_KEYS), A4_KEYS), A4_KEYS),
    }


def refresh_reports(
    spark: SparkSession, tables: dict[str, DataFrame], params: ReportParams, root: str, now: dt.datetime | None = None
) -> DataFrame:
    """Write the nine reports of one run under ``root`` and publish them together.

    Returns one row per report with its row count, read back from what was written.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = publish.new_run_id(now)
    folder = publish.run_folder(root, run_id)
    scope = scoped_rows(tables, params, feedback=True)
    work = f"{publish.work_root(spark)}/scopes"
    publish.write_tables({run_id: scope}, work)
    stored = spark.read.parquet(f"{work}/{run_id}")
    publish.write_tables(reports_from_scope(stored, params), folder)
    publish.mark_published(spark, root, run_id, now, str(params))
    return published_counts(spark, folder)


def published_counts(spark: SparkSession, folder: str) -> DataFrame:
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in REPORT_NAMES]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


_OWNER_MANIFEST = T.StructType([T.StructField("owner", T.StringType()), T.StructField("run", T.StringType())])


def _export_schema(report: DataFrame) -> T.StructType:
    return T.StructType([*report.schema.fields, *_OWNER_MANIFEST.fields])


def export_by_owner(report: DataFrame, path: str, now: dt.datetime | None = None) -> DataFrame:
    """Write report rows with an owner into one partition per ``buid`` and publish them.

    Each run writes ``runs/run=<id>/owner=id-<buid>`` folders, whose names are never empty so that an
    empty ``buid`` differs from none, and then publishes a manifest naming,
    for every owner, the run that holds its current rows: this run's owners point at this run and
    every other owner keeps its earlier run. Readers follow the newest manifest
    (``read_owner_export``), so an owner's partition is replaced only once all writes succeeded, and
    nothing is ever deleted. Returns the rows written by this run.
    """
    spark = report.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = publish.new_run_id(now)
    rows = report.where(F.col("buid").isNotNull()).withColumn("owner", F.concat(F.lit("id-"), "buid"))
    folder = f"{path}/runs/run={run_id}"
    # Rows of an owner meet in few files; an owner with very many is still written by several tasks.
    rows.hint("rebalance", "owner").write.mode("errorifexists").partitionBy("owner").parquet(folder)

    owners = spark.read.schema(_export_schema(report)).option("basePath", f"{path}/runs").parquet(folder)
    manifest = owners.select("owner", F.lit(run_id).alias("run")).distinct()
    current = publish.latest(spark, f"{path}/manifests")
    if current is not None:
        kept = spark.read.schema(_OWNER_MANIFEST).parquet(current.path)
        manifest = kept.join(manifest.select("owner"), "owner", "left_anti").unionByName(manifest)
    folder = publish.attempt_folder(f"{path}/manifests", run_id)
    manifest.write.mode("errorifexists").parquet(folder)
    publish.mark_published(spark, f"{path}/manifests", run_id, now, "", path=folder)
    return owners.select(*REPORT_COLUMNS)


def read_owner_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current export: for each owner, the rows of the run the newest manifest names.

    The semi join on the partition columns lets dynamic partition pruning skip every other folder.
    """
    current = publish.latest(spark, f"{path}/manifests")
    if current is None:
        return spark.createDataFrame([], schema)
    manifest = spark.read.schema(_OWNER_MANIFEST).parquet(current.path)
    rows = spark.read.schema(T.StructType([*schema.fields, *_OWNER_MANIFEST.fields])).parquet(f"{path}/runs")
    return rows.join(manifest, ["owner", "run"], "left_semi").select(*schema.fieldNames())
