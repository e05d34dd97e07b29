"""Ad versions: the current state of each ad and how its delivery status moves between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.schemas import ADS
from adsight.sinks.publish import ensure_checkpoint_dir

_VERSION = "_version"


def latest_versions(ads: DataFrame) -> DataFrame:
    """One row per ``ad_id``: the version with the greatest ``updated_at`` (NULL loses to any value).

    The maximum of a struct led by ``updated_at`` is an ordinary aggregate with partial
    (map-side) aggregation, so an ad with a vast number of versions never gathers in one task,
    and the result is associative: merging the output with newer rows gives the same table as
    running once on everything. Ties on ``updated_at`` are broken by the remaining columns.
    """
    others = [c for c in ADS.columns if c not in ("ad_id", "updated_at")]
    version = F.struct(F.col("updated_at"), *[F.col(c) for c in others])
    latest = ads.groupBy("ad_id").agg(F.max(version).alias(_VERSION))
    return latest.select("ad_id", *[F.col(f"{_VERSION}.{c}").alias(c) for c in ["updated_at", *others]]).select(*ADS.columns)


def current_rows(rows: DataFrame, ads: DataFrame) -> DataFrame:
    """Those of ``rows`` that no row of the same ad in ``ads`` outdates: tied rows all stay.

    An ``updated_at`` that is NULL is earlier than any other. The rows meet their ad's greatest time on
    both columns, so an ad with very many versions spreads over tasks by time.
    """
    latest = ads.groupBy(F.col("ad_id").alias("_ad")).agg(F.max("updated_at").alias("_latest"))
    return rows.join(latest, (F.col("ad_id") == F.col("_ad")) & F.col("updated_at").eqNullSafe(F.col("_latest"))).drop("_ad", "_latest")


def numbered_moments(versions: DataFrame) -> DataFrame:
    """Every distinct ``ad_id`` and ``updated_at``, with a number ``moment`` that rises by one from each moment of an ad to its next.

    The moments are sorted over all tasks, and each task's rows are numbered on from those before it, so
    neither an ad nor the whole table has to fit into one task. The order is stored once, since a
    repeated sort may cut the table in other places.
    """
    ensure_checkpoint_dir(versions.sparkSession)
    order = ["ad_id", "updated_at"]
    placed = versions.select(*order).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_place", 33)).checkpoint()
    # One row for each task.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    parts = parts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return placed.join(parts, "_part").select(*order, (F.col("_place") + F.col("_shift")).alias("moment"))


def status_transitions(ads: DataFrame, ranges: int | None = None) -> DataFrame:
    """Counts of consecutive status changes between an ad's distinct (time, status) versions.

    Versions are ordered by ``updated_at`` then status; each consecutive pair with different
    statuses is one transition.

    An ad may hold a large share of all versions, so the ordering is not done per ad in one task.
    Versions are range-partitioned on (ad, time, status): every partition holds a contiguous slice
    of the global order, and an ad with many versions spans several partitions. Predecessors are
    found inside each partition; for the first version of an ad in a partition, the predecessor is
    the last version of that ad in the nearest earlier partition, found from one summary row per
    (partition, ad).

    Both steps must see the same partition of every version, while range bounds come from a sample
    whose rows arrive in no fixed order. The assignment is therefore checkpointed once (a reliable
    checkpoint, so a lost executor cannot change it) and both steps read it.
    """
    spark = ads.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["ad_id", "updated_at", "effective_status"]
    ensure_checkpoint_dir(spark)
    versions = (
        ads.where(F.col("updated_at").isNotNull() & F.col("effective_status").isNotNull())
        .select(*order)
        .distinct()
        .repartitionByRange(ranges, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part", "ad_id").orderBy("updated_at", "effective_status")
    local_pairs = versions.select(
        "ad_id",
        F.lag("effective_status").over(inside).alias("from_status"),
        F.col("effective_status").alias("to_status"),
    )
    version = F.struct("updated_at", "effective_status")
    slices = versions.groupBy("_part", "ad_id").agg(F.min(version).alias("_first"), F.max(version).alias("_last"))
    across = Window.partitionBy("ad_id").orderBy("_part")
    boundary_pairs = slices.select(
        "ad_id",
        F.lag("_last").over(across)["effective_status"].alias("from_status"),
        F.col("_first")["effective_status"].alias("to_status"),
    )
    pairs = local_pairs.unionByName(boundary_pairs).where(
        F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status"))
    )
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("ad_id").alias("ads")
    )
