"""Sharding by extendible hashing: a directory over hash-prefix bits, in which only oversized buckets split.

Every document has a 64-bit hash. A bucket holds the documents whose hashes begin with its bits;
while it is over the byte limit, it splits on one more bit. All rounds of splitting within a band of
bits are answered by one sum for each prefix, so the number of jobs hardly grows with the data.
Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adsight.llm.texts import checkpointed

HASH_BITS = 64
SPARE_BITS = 6


def _prefix(value, bits):
    """The first ``bits`` bits of a hash as a number (0 for no bits)."""
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", value, (HASH_BITS - bits).cast("int")))


def shard(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` and the shard of every document: ``depth`` and ``prefix`` of its bucket, ``page`` and ``shard_id``.

    Every shard holds at most ``limit`` bytes of UTF-8 text, unless it is a single longer document.
    Rows of equal key and text have equal hashes, which no bit can part; if they alone exceed the
    limit, their bucket fills numbered pages instead. A null text has no bytes; a null key hashes
    like any other. An empty table has no shards.
    """
    if limit < 1:
        raise ValueError("the limit must be at least one byte")
    hashed = docs.select(
        F.col(key).alias("key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(key, text).alias("hash")
    )
    hashed = checkpointed(hashed)
    total = hashed.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    start, open_rows, directories = 0, hashed, []
    while True:
        # The directory over the next bits: bytes below each prefix of each depth in the band.
        finest = open_rows.groupBy(_prefix(F.col("hash"), F.lit(depth)).alias("entry")).agg(F.sum("n_bytes").alias("bytes"))
        bits = finest.select("entry", "bytes", F.explode(F.sequence(F.lit(start), F.lit(depth))).alias("depth"))
        bits = bits.withColumn("prefix", F.call_function("shiftright", "entry", (F.lit(depth) - F.col("depth")).cast("int")) if depth < HASH_BITS else _prefix(F.col("entry"), F.col("depth")))
        buckets = bits.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes")).where((F.col("bytes") <= limit) | (F.col("depth") == depth))
        directory = bits.drop("bytes").join(buckets, ["depth", "prefix"]).groupBy("entry").agg(F.min(F.struct("depth", "prefix", "bytes")).alias("bucket"))
        directory = checkpointed(directory.select("entry", "bucket.*"))
        directories.append((depth, directory))
        oversized = directory.where(F.col("bytes") > limit)
        rest = open_rows.withColumn("entry", _prefix(F.col("hash"), F.lit(depth))).join(oversized.select("entry"), "entry", "left_semi")
        splittable = rest.groupBy("entry").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
        if depth == HASH_BITS or splittable.isEmpty():
            break
        open_rows, start, depth = checkpointed(rest.drop("entry")), depth + 1, min(HASH_BITS, depth + 2 * SPARE_BITS)

    # Each document takes the bucket of the first band in which its bucket fits, or else of the last band.
    placed = hashed
    for i, (bits, directory) in enumerate(directories):
        found = directory.select(F.col("entry").alias(f"entry{i}"), F.struct("depth", "prefix", "bytes").alias(f"bucket{i}"))
        placed = placed.withColumn(f"entry{i}", _prefix(F.col("hash"), F.lit(bits))).join(found, f"entry{i}", "left").drop(f"entry{i}")
    fitting = [F.when(F.col(f"bucket{i}")["bytes"] <= limit, F.col(f"bucket{i}")) for i in range(len(directories))]
    placed = placed.withColumn("bucket", F.coalesce(*fitting, *(F.col(f"bucket{i}") for i in reversed(range(len(directories))))))
    placed = placed.select("key", "n_bytes", "hash", "bucket.*")

    # What hashing can't part: equal hashes whose rows exceed the limit together, by size alone.
    fits = placed.where(F.col("bytes") <= limit).withColumn("page", F.lit(0).cast("long"))
    over = placed.where(F.col("bytes") > limit)
    each = F.greatest(F.floor(F.lit(limit) / F.greatest(F.col("n_bytes"), F.lit(1))), F.lit(1))
    salts = F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    over = over.withColumn("salt", F.pmod(F.monotonically_increasing_id(), salts))
    nth = F.row_number().over(Window.partitionBy("depth", "prefix", "hash", "salt").orderBy("n_bytes")) - 1
    over = over.withColumn("page", F.floor(nth / each) * salts + F.col("salt")).drop("salt")
    shard_id = F.concat_ws("-", "depth", F.hex("prefix"), "page", F.when(F.col("bytes") > limit, F.hex("hash")))
    return fits.unionByName(over).select(F.col("key").alias(key), "n_bytes", "depth", "prefix", "page", shard_id.alias("shard_id"))
