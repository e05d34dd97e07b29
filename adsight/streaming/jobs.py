"""Structured Streaming versions of the reports: ad rows (or reviews) arrive as a file stream.

Every query runs against a checkpoint, so a stopped query resumes where it left off without losing
or repeating input rows.

Jobs that join ads to the other tables hand each micro-batch to ``foreachBatch`` and run the batch
plan on it: the batch engine re-plans at run time (adaptive execution splits a hot account's rows
across tasks, which a streaming plan does not) and the owner counts are pre-aggregated before the
ownership join. Detail rows land in one folder per micro-batch; count tables are bucketed tables
(``adsight.sinks.bucketed``) to which each micro-batch adds its counts as a new published version,
rewriting only the buckets it touches. A micro-batch whose version is already published is skipped
on replay, so every micro-batch counts exactly once. The stored
table itself is the state: no watermark is needed, and a row arriving months after its update day
still adds to that day.

The feedback parse needs no join and appends through the file sink, which commits each micro-batch
exactly once. The other tables are read as they stand when a run starts: what its micro-batches join is
made from them once and stored. ``as_of`` is a fixed parameter, never the arrival clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adsight.functions.feedback import parse_feedback
from adsight.operators.counts import require_keys, weighted_count
from adsight.params import ReportParams
from adsight.plans import detail
from adsight.plans.errors import owner_error_cells
from adsight.plans.scope import SIDES
from adsight.schemas import DETAIL_SCHEMA, REVIEWS, TableSpec
from adsight.sinks import publish
from adsight.sinks.bucketed import BucketedTable, current_ads, summed_counts


def source_path(spark: SparkSession, table: str) -> str:
    """What to stream a stored table from: the folder itself, so that its partition columns are read, or a glob of the one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return table if files.exists(path) and files.getFileStatus(path).isDirectory() else f"{table}*"


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files with the table's declared schema.

    ``path`` is a landing folder or a glob; new files that appear under it are read once each.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def with_stored_sides(spark: SparkSession, tables: dict[str, DataFrame], sides: Iterable[str], root: str) -> dict[str, DataFrame]:
    """The tables, and what micro-batches join of them, written once below ``root`` for the whole run."""
    folder = publish.attempt_folder(root, "sides")
    publish.write_tables({name: SIDES[name](tables) for name in sides}, folder)
    return tables | {name: spark.read.parquet(f"{folder}/{name}") for name in sides}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started meanwhile keep their state in RocksDB, on the executors' disks, instead of in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _append(stream: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    run_available(query)


def feedback_labels(spark: SparkSession, ads_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append every arriving ads row with its parsed label and message; return the written table."""
    parsed = parse_feedback(ads_stream.select("ad_id", "ad_review_feedback"), "ad_review_feedback")
    _append(parsed, out, checkpoint)
    return spark.read.parquet(out).select("ad_id", "ad_review_feedback", "Error", "message")


def ad_detail(spark: SparkSession, ads_stream: DataFrame, tables: dict[str, DataFrame], params: ReportParams, out: str, checkpoint: str) -> DataFrame:
    """Append the detail rows of arriving ads, joined against the other tables as they stand.

    Each attempt at a micro-batch writes a fresh folder and then publishes it under the batch id; a
    micro-batch already published is skipped on replay, so no row is lost or repeated.
    """

    tables = with_stored_sides(spark, tables, ["ownership", "creative_matches", "objectives", "review_matches", "picture_rows"], out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version_id(batch_id)
        if publish.is_published(spark, out, version):
            return
        folder = publish.attempt_folder(out, version)
        detail.ad_detail({**tables, "ads": batch}, params).write.mode("errorifexists").parquet(folder)
        publish.mark_published(spark, out, version, _now(), "", path=folder)

    run_batches(ads_stream, handle, checkpoint)
    return read_published(spark, out, DETAIL_SCHEMA)


def run_batches(stream: DataFrame, handle, checkpoint: str) -> None:
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle).trigger(availableNow=True).start()
    run_available(query)


def read_published(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The rows of every published micro-batch under ``out`` (empty before the first one).

    Attempt folders are found through the published pointers, so an unpublished attempt is never
    read. The pointer table has one small row per micro-batch.
    """
    paths = publish.published_paths(spark, out)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def review_ingest(spark: SparkSession, reviews_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append each review id once, however often and however late it is delivered.

    Every id met so far is state for good, so it is kept on disk.
    """
    with state_on_disk(spark):
        _append(reviews_stream.dropDuplicates(["id"]), out, checkpoint)
    return spark.read.schema(REVIEWS.schema).parquet(out)


def _version_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def add_counts(table: BucketedTable, counts_of):
    """``foreachBatch`` handler: add one micro-batch's counts to the stored count table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version_id(batch_id)
        latest = table.latest_version()
        if latest is not None and latest >= version:
            return
        table.merge(counts_of(batch), version)

    return handle


def _count_stream(
    spark: SparkSession, ads_stream: DataFrame, tables: dict[str, DataFrame], params: ReportParams,
    keys: list[str], schema: T.StructType, root: str, checkpoint: str,
) -> DataFrame:
    tables = with_stored_sides(spark, tables, ["ownership", "creative_matches", "campaign_matches", "review_matches", "picture_matches"], root)

    def counts_of(batch: DataFrame) -> DataFrame:
        cells = owner_error_cells({**tables, "ads": batch}, params)
        return weighted_count(require_keys(cells, keys), keys)

    table = summed_counts(spark, root, schema, keys)
    run_batches(ads_stream, add_counts(table, counts_of), checkpoint)
    return table.read()


def error_counts(spark, ads_stream, tables, params, root: str, checkpoint: str) -> DataFrame:
    """Owner, account and label error counts kept current while ads rows stream in."""
    keys = ["buid", "fad_ad_account_id", "Error"]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys] + [T.StructField("ErrorCount", T.LongType())])
    return _count_stream(spark, ads_stream, tables, params, keys, schema, root, checkpoint)


def daily_errors(spark, ads_stream, tables, params, root: str, checkpoint: str) -> DataFrame:
    """Daily error counts by update day; rows arriving months late still add to their day."""
    keys = ["fad_updated_at", "buid", "fad_ad_account_id", "Error"]
    schema = T.StructType(
        [T.StructField("fad_updated_at", T.DateType())]
        + [T.StructField(k, T.StringType()) for k in keys[1:]]
        + [T.StructField("ErrorCount", T.LongType())]
    )
    return _count_stream(spark, ads_stream, tables, params, keys, schema, root, checkpoint)


def ads_upsert(spark: SparkSession, ads_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Merge streamed ad versions into a current-state table: the latest version per ad wins.

    Each micro-batch rewrites only the hash buckets of the ads it carries. Merging is the same
    associative maximum as ``latest_versions``, so an older version arriving after a newer one
    changes nothing, and a micro-batch whose version is already published is skipped on replay.
    """
    table = current_ads(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = _version_id(batch_id)
        latest = table.latest_version()
        if latest is not None and latest >= version:
            return
        table.merge(batch, version)

    run_batches(ads_stream, handle, checkpoint)
    return table.read()
