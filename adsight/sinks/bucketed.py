"""Keyed tables merged in place, stored in hash buckets of their key.

Rows are spread over ``buckets`` hash buckets of the key columns; each bucket lives in the folder
of the version that last rewrote it, and a published manifest lists the folder of every bucket. A
merge combines the updates with the stored rows of only the buckets they touch (``combine`` reduces
rows to one per key: the latest version of an ad, or the summed count of a count key), writes those
buckets into a new version folder and then publishes a manifest that points untouched buckets at
their old folders. Readers follow the newest manifest, so a failed merge leaves the previous state
readable, and a merge never rewrites data it does not change. Every attempt writes into a fresh
folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.operators.versions import latest_versions
from adsight.schemas import ADS
from adsight.sinks import publish

DEFAULT_BUCKETS = 64

_MANIFEST_SCHEMA = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("path", T.StringType())])


class BucketedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark, self.root, self.schema = spark, root, schema
        self.key, self.combine, self.buckets = list(key), combine, buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def latest_version(self) -> str | None:
        latest = publish.latest(self.spark, self.root)
        return None if latest is None else latest.run_id

    def manifest(self) -> dict[int, str]:
        latest = publish.latest(self.spark, self.root)
        if latest is None:
            return {}
        rows = self.spark.read.schema(_MANIFEST_SCHEMA).json(f"{latest.path}/_manifest").collect()
        return {r["bucket"]: r["path"] for r in rows}

    def read(self) -> DataFrame:
        paths = list(self.manifest().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, updates: DataFrame, version_id: str, now: dt.datetime | None = None) -> None:
        """Merge ``updates`` into the table as version ``version_id`` and publish it."""
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        columns = self.schema.fieldNames()
        fresh = self.combine(updates.select(*columns)).withColumn("_bucket", self.bucket()).persist()
        try:
            touched = sorted(r["_bucket"] for r in fresh.select("_bucket").distinct().collect())
            manifest = self.manifest()
            old_paths = [manifest[b] for b in touched if b in manifest]
            merged = fresh.select(*columns)
            if old_paths:
                merged = self.spark.read.schema(self.schema).parquet(*old_paths).unionByName(merged)
            folder = publish.attempt_folder(self.root, version_id)
            # Rows of a bucket meet in few files; a large bucket is still written by several tasks.
            (
                self.combine(merged)
                .select(*columns)
                .withColumn("_bucket", self.bucket())
                .hint("rebalance", "_bucket")
                .write.mode("errorifexists")
                .partitionBy("_bucket")
                .parquet(f"{folder}/data")
            )
        finally:
            fresh.unpersist()
        for b in touched:
            manifest[b] = f"{folder}/data/_bucket={b}"
        entries = self.spark.createDataFrame(sorted(manifest.items()), _MANIFEST_SCHEMA)
        entries.coalesce(1).write.mode("errorifexists").json(f"{folder}/_manifest")
        publish.mark_published(self.spark, self.root, version_id, now, "", path=folder)


def current_ads(spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """The current state of every ad: one row per ``ad_id``, its latest version."""
    return BucketedTable(spark, root, ADS.schema, ["ad_id"], latest_versions, buckets)


def summed_counts(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], value: str = "ErrorCount",
                  buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    """A count table: one row per key, whose ``value`` is the sum of everything merged for it."""

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(F.sum(value).cast("bigint").alias(value))

    return BucketedTable(spark, root, schema, key, combine, buckets)
