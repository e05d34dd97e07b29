"""Near-duplicates by SimHash, found with covering locality-sensitive hashing.

A fingerprint bit is set if it is set in more than half of the shingle hashes. Masks built from a
code of ``radius + 1`` bits guarantee that any two fingerprints at most ``radius`` bits apart agree
under at least one of the ``2^(radius + 1) - 1`` masks, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.components import connected_components
from adsight.llm.texts import checkpointed, map_texts, numbered

SEED = 42
LARGEST_BLOCK = 8192


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a whole text; zero without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def covering_masks(radius: int) -> np.ndarray:
    """Masks over 64 bits such that any ``radius`` bits are all left out by at least one of them.

    Each bit position gets a non-zero code word of ``radius + 1`` bits, and each non-zero word one
    mask: the positions whose code word has odd parity with it. The words that are even with any
    ``radius`` given code words form a space with a non-zero member.
    """
    words = 1 << (radius + 1)
    codes = np.random.default_rng(0).permutation(np.resize(np.arange(1, words), 64))
    odd = lambda x: bin(int(x)).count("1") & 1
    return np.array([sum(odd(code & word) << i for i, code in enumerate(codes)) for word in range(1, words)], np.uint64)


def _links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the values of a bucket as all its close pairs would; each value is reached once."""
    left = np.unique(values)
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= radius
            for other in left[near]:
                yield int(at), int(other)
                front.append(other)
            left = left[~near]


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` between distinct fingerprints whose components are those of all pairs within ``radius`` bits.

    ``fingerprints`` holds distinct values in a column ``print``. A bucket of values that agree under
    a mask is swept in memory; one with over ``LARGEST_BLOCK`` values is cut into blocks, and each
    two of its blocks are swept together in a task of their own.
    """
    masks = [int(m) for m in covering_masks(radius).view(np.int64)]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("masked")) for i, m in enumerate(masks))))
    rows = fingerprints.select("print", tables.alias("t")).select("print", "t.*")
    blocks = F.ceil(F.col("n") / LARGEST_BLOCK).cast("int")
    shared = checkpointed(rows.groupBy("mask", "masked").agg(F.count("*").alias("n")).where("n > 1").select("mask", "masked", blocks.alias("blocks")))
    rows = rows.join(shared, ["mask", "masked"])
    # Value in block i of k goes to the pairs (min(i, j), max(i, j)) for every j below k.
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(block, j) * F.col("blocks") + F.greatest(block, j))
    rows = rows.select("mask", "masked", F.explode(pairs).alias("pair"), "print").repartition("mask", "masked", "pair").sortWithinPartitions("mask", "masked", "pair")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_values = None, []
        found: list[tuple[int, int]] = []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            values = batch.column(3).to_numpy().view(np.uint64)
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, len(values)]):
                key = tuple(keys[:, start])
                if key != open_key:
                    if open_values:
                        found += _links(np.concatenate(open_values), radius)
                    open_key, open_values = key, []
                open_values.append(values[start:end])
            yield _edges(found)
            found = []
        if open_values:
            yield _edges(list(_links(np.concatenate(open_values), radius)))

    return rows.mapInArrow(sweep, "a long, b long").distinct()


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Texts link if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest key that can be reached, the own one included. Null texts and texts without words
    have fingerprint zero and link like others. Equal texts are grouped first and never paired. A
    null key is no candidate for ``component_id``, but its row gets one (null if no key is in reach).
    """
    def prints(texts: list[str | None]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    printed = checkpointed(map_texts(docs.select(F.col(key).alias("key"), text), text, prints, {"print": T.LongType()}))
    classes = checkpointed(printed.groupBy("print").agg(F.min("key").alias("first")))
    members = connected_components(checkpointed(close_links(classes.select("print"), radius)))
    classes = classes.join(members, classes["print"] == members["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    # Stored, so that the join can split a component of very many fingerprints.
    firsts = checkpointed(classes.groupBy("component").agg(F.min("first").alias("component_id")))
    named = checkpointed(classes.join(firsts, "component").select("print", "component_id"))
    return printed.join(named, "print").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest key, any one of those that share it.

    Rows without a key come last. Each row is judged by its own text, also where others have its key.
    """
    rows = numbered(docs)
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col("~row").alias("row"))
    found = near_duplicates(rows.select(order.alias("order"), F.col(text).alias("text")), shingle, radius, key="order")
    others = found.where("order.row <> component_id.row").select(F.col("order.row").alias("~row"))
    return rows.join(others, "~row", "left_anti").select(docs.columns)
