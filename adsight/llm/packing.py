"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents and gaps are kept in order of size, and equal sizes are interchangeable, so both are runs:
how many documents have a length, and which sequences have how much room. Each round takes the
longest documents left, sweeps the gaps upwards from the tightest that fits, settles who gets which
gap by rank, and puts the shrunken gaps back. The rounds see at most one run for each length,
however many documents there are; Spark ranks the documents and places them by the runs.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache
from itertools import chain
from struct import pack as packed_numbers

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import byte_symbols, checkpointed, map_texts

CACHED_WORDS = 400_000
# Letters of ASCII and Latin-1: lower-casing and normalising them needs no context.
_PLAIN = re.compile(rb"((?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+)([.,!?;:|*&%$#)]*)")
_TAILED = re.compile(rb"(.*[^.,!?;:|*&%$#)])([.,!?;:|*&%$#)]+)", re.S)
_PIECE = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])


class WordTokens:
    """Token ids of texts for a vocabulary that drops white space, so that words can be encoded one by one and kept."""

    def __init__(self, vocabulary: str):
        self.library = tokenizers.Tokenizer.from_str(vocabulary)
        self.tokenize = self.library.model.tokenize
        self.kept: dict[bytes, bytes] = {}
        # Vocabularies spell each byte as one printable character.
        spelled = {byte: char for char, byte in byte_symbols().items()}
        self.spelling = {i: "".join(spelled[b] for b in chr(i).encode()) for i in range(0xC0, 0x100)}

    def _library_ids(self, part: bytes) -> bytes:
        return np.array(self.library.encode(part.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        """Ids of a word. Marks behind a letter are a token run of their own, unless special tokens hold them."""
        kept = self.kept
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            lower = letters.decode().lower()
            letters = lower.encode()
            found = kept.get(letters)
            if found is None:
                ids = [t.id for t in self.tokenize(lower if lower.isascii() else lower.translate(self.spelling))]
                found = packed_numbers(f"<{len(ids)}I", *ids)
        elif b"<" not in word and (tailed := _TAILED.fullmatch(word)) and tailed[1].decode().lower()[-1].isalpha():
            letters, marks = tailed.groups()
            found = kept.get(letters) or self._library_ids(letters)
        else:
            letters, marks, found = word, b"", self._library_ids(word)
        if len(letters) <= 64:
            kept[letters] = found
        if marks:
            found += kept.get(marks) or kept.setdefault(marks, self._library_ids(marks)) if len(marks) <= 64 else self._library_ids(marks)
        return found

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers."""
        cut, kept = [(text or "").encode().split() for text in texts], self.kept
        if len(kept) >= CACHED_WORDS:
            kept.clear()
        new = set(chain.from_iterable(cut)).difference(kept)
        for word in new:
            kept[word] = self._word(word)
        out = [b"".join(map(kept.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > 64:
                del kept[word]
        return out


@lru_cache(4)
def word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, text: str = "text") -> DataFrame:
    """One row for each piece of each document: ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its ids and the end id; a null text has the end id only. Documents longer than
    ``capacity`` are cut into pieces of that length, the last one shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def cut(texts: list[str | None]) -> list:
        out = []
        for ids in word_tokens(shared.value).ids(texts):
            ids += end
            starts = range(0, len(ids), 4 * capacity)
            parts = [ids[s : s + 4 * capacity] for s in starts]
            out.append([{"piece": i, "start": s // 4, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for i, (s, p) in enumerate(zip(starts, parts))])
        return [out]

    cut_up = map_texts(docs, text, cut, {"~pieces": T.ArrayType(_PIECE)})
    others = [cut_up[c] for c in cut_up.columns if c not in (*_PIECE.names, "~pieces")]
    return cut_up.select(*others, F.inline("~pieces"))


def best_fit(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place runs of documents: (length, first rank, first sequence, offset, documents a sequence).

    Documents of a length are numbered from 0. From the first rank of a row to the next row of that
    length, they fill one sequence after the other, each with the stated number of documents.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    rooms: list[int] = []
    placed, opened = [], 0

    def put_back(room: int, first: int, count: int) -> None:
        if count and room:
            if not runs[room]:
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = runs[room].pop()
                if not runs[room]:
                    rooms.pop(at)
            else:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = room // length
            full = min(count, left // each)
            if full:
                placed.append((length, rank, first, capacity - room, each))
                put_back(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and 0 < left < each:
                placed.append((length, rank, first + full, capacity - room, left))
                put_back(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            put_back(room, first + full, count - full)
    return placed


def pack(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, from its ``length`` (1 to ``capacity``).

    ``pieces`` is read several times and should be stored. Repeated and null keys are packed like
    others. Only the number of pieces of each length, at most ``capacity`` numbers, reaches the driver.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("~salt", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(salts)))
    sizes = checkpointed(salted.groupBy("length", "~salt").agg(F.count("*").alias("~n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("~n").alias("n")).collect()}
    placed = sorted(best_fit(counts, capacity))
    plan = spark.sparkContext.broadcast(np.array(placed, np.int64).reshape(-1, 5))

    before = Window.partitionBy("length").orderBy("~salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("~before", F.coalesce(F.sum("~n").over(before), F.lit(0))).drop("~n")
    inside = Window.partitionBy("length", "~salt").orderBy(key, "piece")
    ranked = salted.withColumn("~rank", F.row_number().over(inside) - 1).join(offsets, ["length", "~salt"])
    ranked = ranked.withColumn("~rank", F.col("~rank") + F.col("~before"))

    def place(batches):
        import pyarrow as pa

        rows = plan.value
        # Row numbers of one length lie together; 2^44 documents of a length have room.
        starts = (rows[:, 0] << 44) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "~rank"))
            _, first_rank, first, offset, each = rows[np.searchsorted(starts, (length << 44) + rank, side="right") - 1].T
            sequence, nth = np.divmod(rank - first_rank, each)
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(first + sequence), pa.array(offset + nth * length)], names=[*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    added = [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")]
    return ranked.mapInArrow(place, T.StructType([*(pieces.schema[c] for c in kept), *added]))


def pack_texts(docs: DataFrame, vocabulary: str, capacity: int = 4096, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise whole texts and pack their pieces into sequences of at most ``capacity`` tokens."""
    return pack(checkpointed(tokenized_pieces(docs.select(key, text), vocabulary, capacity, text=text)), capacity, key)
