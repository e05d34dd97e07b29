"""Removal of long passages that occur more than once, with a family of sparse suffix arrays.

A window is a run of so many bytes or words; it is repeated if the same run starts anywhere else.
Each window is owned by the smallest hash among its inner runs of some length, and neighbouring
windows with one owner form a stretch. A suffix array holds the stretches of a batch of documents, sorted by owner
and by what follows; equal windows have equal owners, so they meet there. Each new array is
merge-scanned against the stored ones for owners that both hold, and then becomes one of them. Arrays
of equal rank merge into the next rank, which leaves about as many as the number of batches has digits
in base two.

Stretches that occur again as a whole are repeated. Where only owners agree, the stretches are cut
out and their windows compared with each other. An owner of very many different stretches, as in a
notice within a third of all texts, is split up first by longer inner runs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from adsight.llm.texts import ROWS_AT_ONCE, numbered, stored

AT_ONCE = 1 << 18
LARGEST_GROUP = 1 << 13
BASE = 0x9E3779B97F4A7C15


class Window(NamedTuple):
    """The length of a window, at most ``AT_ONCE``, in bytes or in words. Words are runs of anything but ASCII white space."""

    length: int
    words: bool = False

    @property
    def inner(self) -> tuple[int, int, int]:
        """Lengths of the inner runs of each comparison; the last are the windows themselves."""
        return max(1, self.length * 4 // 25), max(1, self.length * 24 // 25), self.length

    @property
    def least_bytes(self) -> int:
        return 2 * self.length - 1 if self.words else self.length


LONG_RUN = Window(400)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of ``BASE`` and of its inverse modulo 2^64."""
    numbers = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        line = np.full(2 * AT_ONCE, base, np.uint64)
        line[0] = 1
        powers.append(np.multiply.accumulate(line))
    return numbers, *powers


class Hashes:
    """Hashes of any runs of bytes or words within a part of a text, from running sums of their numbers."""

    def __init__(self, numbers: np.ndarray):
        _, powers, self.inverse = _tables()
        self.sums = np.zeros(len(numbers) + 1, np.uint64)
        np.cumsum(numbers * powers[: len(numbers)], out=self.sums[1:])

    def runs(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def each(self, length: int) -> np.ndarray:
        """The hashes of all runs of one length."""
        n = len(self.sums) - length
        return self.runs(slice(0, n), slice(length, length + n))


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end."""
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _parts(text: bytes, window: Window) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a long text: a number for each byte or word, and where each begins and ends. Every window lies in exactly one part."""
    if window.words:
        begins, ends = _words(text)
        for first in range(0, len(begins) - window.length + 1, AT_ONCE):
            part = slice(first, first + AT_ONCE + window.length - 1)
            words = zip(begins[part].tolist(), ends[part].tolist())
            yield np.fromiter((xxhash.xxh64_intdigest(text[a:b]) for a, b in words), np.uint64), begins[part], ends[part]
        return
    for first in range(0, len(text) - window.length + 1, AT_ONCE):
        data = np.frombuffer(text[first : first + AT_ONCE + window.length - 1], np.uint8)
        places = np.arange(first, first + len(data) + 1)
        yield _tables()[0][data], places[:-1], places[1:]


def stretches(text: bytes, window: Window, inner_length: int) -> list[tuple[int, int, int, int, bool]]:
    """(owner, hash of the whole stretch, its first byte, the byte after its last, loop) for all windows of a text.

    In a loop the owner occurs more than once, as in a line said over and over, so its own windows may be equal.
    """
    out: list[tuple[int, int, int, int, bool]] = []
    length = window.length
    for numbers, begins, ends in _parts(text, window):
        hashes = Hashes(numbers)
        inner = hashes.each(inner_length)
        inner ^= inner >> np.uint64(32)
        inner *= np.uint64(BASE)
        n, width, span, owner = len(numbers) - length + 1, length - inner_length + 1, 1, inner
        while 2 * span <= width:
            owner, span = np.minimum(owner[:-span], owner[span:]), 2 * span
        owner = np.minimum(owner[:n], owner[width - span : width - span + n])
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        count = np.diff(np.append(first, n))
        end = first + count + length - 1
        whole = hashes.runs(first, end) + (end - first).astype(np.uint64)
        owner = owner[first]
        loops = [np.count_nonzero(inner[f : f + c + width - 1] == o) > 1 for f, c, o in zip(first.tolist(), count.tolist(), owner)]
        out += zip(owner.view(np.int64).tolist(), whole.view(np.int64).tolist(), begins[first].tolist(), ends[end - 1].tolist(), loops)
    return out


def _array(rows: DataFrame) -> DataFrame:
    """A suffix array: for each owner and stretch, whether it is a loop, how often it occurs, and the first row that has it."""
    return rows.groupBy("owner", "stretch", "loop").agg(F.sum("times").alias("times"), F.min("first").alias("first"))


def _entries(found: DataFrame) -> DataFrame:
    return found.select("owner", "stretch", "loop", F.lit(1).cast("long").alias("times"), F.col("row").alias("first"))


class SuffixArrays:
    """The arrays of the batches of stretches added so far, each with its rank, and the owners that were met again."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []
        self.again: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Sort the batch into an array, scan it against the others for common owners, and merge arrays of equal rank."""
        new = stored(_array(_entries(batch)).sortWithinPartitions("owner", "stretch"))
        owners = new.groupBy("owner").agg(F.sum("times").alias("all"), F.max("loop").alias("looped"))
        matches = [owners.where("all > 1 OR looped").select("owner")]
        matches += [new.select("owner").join(level.select("owner").hint("merge"), "owner", "left_semi") for _, level in self.levels]
        self.again.append(stored(reduce(DataFrame.union, matches).distinct()))
        rank, equal = 0, [new]
        while self.levels and self.levels[-1][0] == rank:  # all that would merge one after another do so at once
            rank, equal = rank + 1, [*equal, self.levels.pop()[1]]
        self.levels.append((rank, stored(_array(reduce(DataFrame.union, equal)).sortWithinPartitions("owner", "stretch")) if rank else new))

    def repeated(self) -> DataFrame:
        """The entries whose owner occurs again or in a loop; ``kinds`` counts the stretches that share it."""
        again = reduce(DataFrame.union, self.again).distinct()
        entries = stored(_array(reduce(DataFrame.union, (array for _, array in self.levels)).join(again, "owner", "left_semi")))
        # Stored, so that the join can split an owner of very many stretches.
        kinds = stored(entries.groupBy("owner").agg(F.count("*").alias("kinds")))
        return stored(entries.join(kinds, "owner"))


def _cut(pieces: DataFrame, window: Window, inner_length: int) -> DataFrame:
    """All stretches of the pieces, which have a ``row``, the place ``base`` in its text, and the bytes ``data``."""
    names = ["row", "base", "owner", "stretch", "start", "end", "loop"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                found = [(row, base, o, s, base + a, base + b, loop) for row, base, data in zip(*(c.to_pylist() for c in part.columns)) for o, s, a, b, loop in stretches(data, window, inner_length)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    return pieces.select("row", "base", "data").mapInArrow(run, ", ".join(f"`{n}` long" for n in names[:-1]) + ", loop boolean")


def _packed(frame: DataFrame, data: str) -> DataFrame:
    """The frame with one column compressed, which is what most of a shuffle consists of."""
    at = frame.columns.index(data)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, data, pa.array([d and zlib.compress(d, 1) for d in batch[data].to_pylist()], pa.binary()))

    frame = frame.withColumn(data, F.col(data).cast("binary"))
    return frame.mapInArrow(pack, frame.schema)


def _cut_out(pieces: DataFrame, listed: DataFrame) -> DataFrame:
    """The bytes of the listed stretches as pieces of their own, with their owner and ``kinds``. Pieces travel compressed."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                out = []
                for row, base, packed, parts in zip(*(c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)):
                    data = zlib.decompress(packed)
                    out += [(row, p["start"], data[p["start"] - base : p["end"] - base], p["owner"], p["kinds"]) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["row", "base", "data", "owner", "kinds"])

    found = _packed(pieces.select("row", "base", "data"), "data").join(listed, ["row", "base"]).select("row", "base", "data", "parts")
    return stored(found.mapInArrow(take, "row long, base long, data binary, owner long, kinds long"), "zstd")


def _repeated_windows(group: list[tuple[int, int, bytes]], window: Window) -> Iterator[tuple[int, int, int]]:
    """``row``, start and end of the repeated windows within pieces of one owner, which hold all windows it owns."""
    parts = [(row, base, begins, ends, Hashes(numbers).each(window.length)) for row, base, data in group for numbers, begins, ends in _parts(data, window)]
    _, same, count = np.unique(np.concatenate([p[-1] for p in parts]), return_inverse=True, return_counts=True)
    again, at = count[same] > 1, 0
    for row, base, begins, ends, hashes in parts:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], again[at : at + len(hashes)], [False]))))
        at += len(hashes)
        for first, after in zip(edges[::2].tolist(), edges[1::2].tolist()):
            yield row, base + int(begins[first]), base + int(ends[after + window.length - 2])


def _compared(pieces: DataFrame, window: Window) -> DataFrame:
    """Repeated windows within each owner's pieces, as ``row``, ``start`` and ``end``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        groups = ([row[1:] for row in own] for _, own in groupby(rows, key=itemgetter(0)))
        found = (span for group in groups for span in _repeated_windows(group, window))
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], names=["row", "start", "end"])

    together = pieces.select("owner", "row", "base", "data").repartition("owner").sortWithinPartitions("owner")
    return together.mapInArrow(run, "row long, start long, end long")


def _spans(found: list[dict]) -> list[tuple[int, int]]:
    """Bytes covered by the windows of repeated stretches, as disjoint spans in order."""
    starts = np.array([s["start"] for s in found], np.int64)
    ends = np.array([s["end"] for s in found], np.int64)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist()))


def _repeated_stretches(docs: DataFrame, text: str, window: Window, batches: int, largest_group: int) -> Iterator[DataFrame]:
    """``row``, ``start`` and ``end`` of stretches that together cover the repeated windows."""
    row, data = F.col("~row").alias("row"), F.col(text).cast("binary").alias("data")
    pieces = docs.where(F.octet_length(text) >= window.least_bytes).select(row, F.lit(0).cast("long").alias("base"), data)
    for inner_length in window.inner:
        found = stored(_cut(pieces, window, inner_length), "zstd")
        arrays = SuffixArrays()
        for number in range(batches):
            arrays.add(found.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == number))
        matched = stored(found.drop("loop").join(arrays.repeated(), ["owner", "stretch"]), "zstd")
        if inner_length == window.length:  # a window is its own owner
            yield matched.select("row", "start", "end")
            return
        yield matched.where("times > 1").select("row", "start", "end")
        # One copy of a stretch stands for all where it is compared again with others, or with itself in a loop.
        alike = matched.where("(loop OR kinds > 1) AND (times = 1 OR row = first)")
        pieces = _cut_out(pieces, alike.groupBy("row", "base").agg(F.collect_list(F.struct("start", "end", "owner", "kinds")).alias("parts")))
        yield _compared(pieces.where(F.col("kinds") <= largest_group), window)
        pieces = pieces.where(F.col("kinds") > largest_group)
        if pieces.isEmpty():
            return


def _spans_by_row(rows: DataFrame, text: str, windows: tuple[Window, ...], batches: int = 4, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """``~row`` and ``spans`` of the numbered rows that have any."""
    repeated = [found for window in windows for found in _repeated_stretches(rows, text, window, batches, largest_group)]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in _spans(found)] for found in batch["found"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["~row"], pa.array(spans, type=kind)], names=["~row", "spans"])

    covered = reduce(DataFrame.union, repeated).groupBy(F.col("row").alias("~row")).agg(F.collect_list(F.struct("start", "end")).alias("found"))
    return covered.mapInArrow(join, "`~row` long, spans array<struct<start: long, end: long>>")


def repeated_spans(docs: DataFrame, text: str = "text", windows: tuple[Window, ...] = (LONG_RUN,), batches: int = 4, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """The documents with ``spans``: the byte ranges covered by repeated windows of any of the given kinds, in order and apart.

    A range is ``start`` and ``end``, the latter left out. Null, empty and short texts have none.
    Repeated rows count as two places for their text. Bytes and words are compared by 64-bit hashes,
    words whatever white space is between them, and only where a shorter run within them agrees too.
    Stretches of one owner are compared in one task if it has at most ``largest_group``; the result does
    not depend on it.
    """
    rows = numbered(docs)
    return rows.join(_spans_by_row(rows, text, windows, batches, largest_group), "~row", "left").drop("~row")


def _kept(text: bytes, spans: list[dict] | None) -> bytes:
    at, out = 0, []
    for span in spans or []:
        out.append(text[at : span["start"]])
        at = span["end"]
    return b"".join([*out, text[at:]])


def _with_spans(docs: DataFrame, text: str, windows: tuple[Window, ...], compute, fields: dict[str, T.DataType]) -> DataFrame:
    """Replace each text by what ``compute`` makes of its bytes (or None) and its repeated spans."""
    rows = numbered(docs)
    frame = _packed(rows, text).join(_spans_by_row(rows, text, windows), "~row", "left")
    kept = [c for c in docs.columns if c not in (text, *fields)]
    schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, t) for n, t in fields.items())])
    types = [to_arrow_type(t) for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = [compute(t and zlib.decompress(t), s) for t, s in zip(part[text].to_pylist(), part["spans"].to_pylist())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *map(pa.array, zip(*made), types)], names=schema.names)

    return frame.mapInArrow(run, schema)


def removal_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that stay."""
    def report(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, int, str]:
        return len(text or b""), sum(s["end"] - s["start"] for s in spans or []), len(spans or []), sha256(_kept(text or b"", spans)).hexdigest()

    fields = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept_sha256": T.StringType()}
    return _with_spans(docs.select(key, text), text, (LONG_RUN,), report, fields)


def remove_repeated(docs: DataFrame, text: str = "text", windows: tuple[Window, ...] = (LONG_RUN,)) -> DataFrame:
    """The documents without the bytes of repeated passages.

    A character of which a part is removed goes as a whole. Null texts stay null, and all other columns
    stay as they are.
    """
    def cut(text: bytes | None, spans: list[dict] | None) -> tuple[str | None]:
        return (None if text is None else _kept(text, spans).decode(errors="ignore"),)

    names = [c if c == text else f"~{i}" for i, c in enumerate(docs.columns)]
    return _with_spans(docs.toDF(*names), text, windows, cut, {text: T.StringType()}).select(names).toDF(*docs.columns)
