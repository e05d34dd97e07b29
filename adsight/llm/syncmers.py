"""Document fingerprints from closed syncmers.

A run of ``K`` characters is a closed syncmer if the smallest of its inner runs of ``S`` characters
is the first or the last. That depends on the run alone, so texts that share a passage share its
anchors wherever it stands. A fingerprint keeps, for each of ``SLOTS`` classes of anchors, the
smallest hash and its place among the others. Two fingerprints are matched by place: of the slots
that agree, the most that follow each other in the same order in both texts count. Their share
estimates how much of the two texts is a common sequence of passages.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import ROWS_AT_ONCE, map_texts

K, S = 16, 5
SLOTS = 128
EMPTY = 0xFFFFFFFFFFFFFFFF
PLACE = 0xFFFFFFFF
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` characters."""
    n = len(points) - size + 1
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = (found ^ points[i : i + n]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def anchors(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of a text. One shorter than ``K`` is its own anchor, an empty one has none."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if len(points) < K:
        return np.zeros(1, np.int64), _run_hashes(points, len(points))
    inner = _run_hashes(points, S)
    # The minimum of each K - S + 1 neighbours, from minima of 2, 4 and 8.
    width, span, least = K - S + 1, 1, inner
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = len(points) - K + 1
    least = np.minimum(least[:n], least[width - span : width - span + n])
    at = np.flatnonzero((inner[:n] == least) | (inner[width - 1 : width - 1 + n] == least))
    found = np.zeros(len(at), np.uint64)
    for start in range(0, K, S):  # every character of the run lies in one of these inner runs
        found = (found ^ inner[at + min(start, K - S)]) * _MIX
        found ^= found >> np.uint64(32)
    return at, found


def sketch(text: str | None) -> np.ndarray:
    """Each slot's smallest 32-bit value, followed by the 32 bits of its first position; ``EMPTY`` where no anchor falls."""
    at, hashes = anchors(text)
    slots = np.full(SLOTS, EMPTY, np.uint64)
    values = np.minimum(hashes >> np.uint64(32), np.uint64(PLACE - 1))
    np.minimum.at(slots, (hashes % np.uint64(SLOTS)).astype(np.int64), values << np.uint64(32) | at.astype(np.uint64))
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Of the slots that either text fills, the share that agrees and stands in one order in both; 1 for two empty texts."""
    filled = np.count_nonzero((a != EMPTY) | (b != EMPTY))
    same = (a >> np.uint64(32) == b >> np.uint64(32)) & (a != EMPTY)
    places = (b[same] & np.uint64(PLACE))[np.argsort(a[same] & np.uint64(PLACE))]
    ends: list[int] = []  # the smallest last place of a rising sequence of each length
    for place in places.tolist():
        length = bisect_left(ends, place)
        ends[length : length + 1] = [place]
    return len(ends) / filled if filled else 1.0


def _hex(slots: np.ndarray) -> str:
    """The values of all slots, and then the rank of each by its position, which is all that ``likeness`` looks at."""
    ranks = np.argsort(np.argsort(slots & np.uint64(PLACE), kind="stable"))
    return (slots >> np.uint64(32)).astype(">u4").tobytes().hex() + ranks.astype(np.uint8).tobytes().hex()


def fingerprints(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``fingerprint``, the slots of every whole text in hex digits. A null text counts as empty."""
    return map_texts(docs, text, lambda texts: [[_hex(sketch(t)) for t in texts]], {"fingerprint": T.StringType()}, keep_text)


def anchor_table(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by its ``anchors``: position and hash of each, for matching passages by place."""
    kind = T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("hash", T.LongType())]))

    def located(texts: list[str | None]) -> list:
        found = [anchors(t) for t in texts]
        return [[[{"at": a, "hash": h} for a, h in zip(at.tolist(), hashes.view(np.int64).tolist())] for at, hashes in found]]

    return map_texts(docs, text, located, {"anchors": kind})


def _ranges(marks: np.ndarray):
    """The number of marks above each key."""
    return F.pandas_udf(lambda keys: pd.Series(len(marks) - np.searchsorted(marks, keys, side="right")), "int")


def _hosts(tops: np.ndarray, hosts: np.ndarray):
    """The range before the one that begins with each key, or -1 for keys that begin none."""
    def host(keys: pd.Series) -> pd.Series:
        at = np.minimum(np.searchsorted(tops, keys), len(tops) - 1)
        return pd.Series(np.where(tops[at] == keys, hosts[at], -1))

    return F.pandas_udf(host, "int")


def _with_next(docs: DataFrame) -> DataFrame:
    """``key``, ``text``, ``range`` and ``guest``: the rows dealt into ranges of descending keys.

    Each range also gets, as a guest behind its own rows, the first row of the next range (of the
    last: the first row of all), so that every row meets the one that follows it. Only one key for
    each range reaches the driver.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce("key", F.lit(-(2**63)))
    keys = docs.select(place.alias("place"))
    marks = np.array(sorted({int(m) for m in keys.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts)}), np.int64)
    number = _ranges(marks)
    firsts = keys.groupBy(number("place").alias("range")).agg(F.max("place").alias("top")).orderBy("top").collect()
    if not firsts:
        return docs.selectExpr("key", "text", "0 AS range", "false AS guest")
    tops, ranges = np.array([r["top"] for r in firsts], np.int64), np.array([r["range"] for r in firsts])
    host = _hosts(tops, np.roll(ranges, -1))
    own = docs.select("key", "text", number(place).alias("range"), host(place).alias("host"))
    guest = F.when(F.col("host") >= 0, F.struct(F.col("host").alias("range"), F.lit(True).alias("guest")))
    return own.select("key", "text", F.inline(F.array_compact(F.array(F.struct("range", F.lit(False).alias("guest")), guest))))


def compare_with_next(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text, an edited form of it, and the text of the next row by descending key.

    The edited text has its second half (rounded down) replaced by as many characters from the start
    of the next text, or all of them if it is shorter; the last row is followed by the first. Rows
    that share a key follow each other in the order of their texts' hashes. Null texts count as
    empty; null keys come last. Adds ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness ``near_edited`` and ``near_next``.
    """
    dealt = _with_next(docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")))
    ranges = dealt.repartition("range").sortWithinPartitions("range", "guest", F.desc_nulls_last("key"), F.xxhash64("text"))
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = []
                for row in batch.slice(start, ROWS_AT_ONCE).to_pylist():
                    own = (row["range"], row["guest"], row["key"], row["text"], sketch(row["text"]))
                    if last and last[0] == own[0] and not last[1]:
                        _, _, last_key, old, slots = last
                        half = len(old) // 2
                        edited = old[: len(old) - half] + own[3][:half]
                        changed = sketch(edited)
                        out.append((last_key, len(old), sha256(edited.encode()).hexdigest(), _hex(slots), _hex(changed), likeness(slots, changed), likeness(slots, own[4])))
                    last = own
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return ranges.mapInArrow(follow, f"`{key}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
