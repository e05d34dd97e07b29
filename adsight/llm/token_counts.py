"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

A BPE encoding is closed under prefixes: dropping its last token leaves the encoding of the shorter
text. So the encoding of a piece cut at byte i ends in the one token t that fits behind the encoding
cut at i - len(t), and the counts of all prefixes follow by dynamic programming. Truncation and
budget questions are then answered from the stored counts, without encoding anything again.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import byte_symbols, map_texts

# How byte-level BPE vocabularies cut a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = "\t-\r \x85\xa0  -     　"
# A piece never holds white space behind anything else, so texts can be cut there first.
_BLANKS = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{_SPACE}]", c))
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
CACHED_CHUNKS = 400_000
CACHED_PIECES = 200_000
NEVER = 1 << 60
SHORT = 64
SIDE_BY_SIDE = 8192
_SLOT_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _slots(keys: np.ndarray) -> np.ndarray:
    """A place in a table of ``2^_SLOT_BITS`` entries for each key."""
    return (keys * _BASE >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


class PrefixCounter:
    """Token counts for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        symbols = byte_symbols()
        spelled = lambda token: bytes(symbols[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.tokens = {spelled(t) for t in spec["model"]["vocab"] if all(c in symbols for c in t)}
        self.longest = max(map(len, self.tokens))
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(spelled(a), spelled(b)): rank for rank, (a, b) in enumerate(merges)}
        self._halves = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._pieces: dict[str, bytes | list[int]] = {}
        self._chunks: dict[str, int] = {}
        self._number_tokens()

    def _number_tokens(self) -> None:
        """Sort the tokens by hash, mark the slots of the hashes, and set up the table of pairs judged so far."""
        digits = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
        self._digits, self._powers = digits, np.full(SHORT + 1, _BASE)
        self._powers[0] = 1
        self._powers = np.multiply.accumulate(self._powers)
        short = [t for t in self.tokens if len(t) <= SHORT]
        hashes = np.array([sum(int(digits[b]) * int(self._powers[len(t) - 1 - i]) for i, b in enumerate(t)) % (1 << 64) for t in short], np.uint64)
        order = np.argsort(hashes)
        self._by_hash, self._numbered = hashes[order], [short[i] for i in order]
        self._marked = np.zeros(1 << _SLOT_BITS, bool)
        self._marked[_slots(hashes)] = True
        self._pairs = np.full(1 << _SLOT_BITS, NEVER, np.uint64)
        self._pairs_fit = np.zeros(1 << _SLOT_BITS, bool)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The symbols that stood at one edge of the token while it was merged, each with the rank of the merge that ended it."""
        found = self._edges.get((token, side))
        if found is None:
            found, symbol, until = [], token, NEVER
            while symbol in self._halves:
                found.append((symbol, until))
                halves = self._halves[symbol]
                until, symbol = self.ranks[halves], halves[side]
            found = self._edges[token, side] = [*found, (symbol, until)][::-1]
        return found

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart when their joined bytes are encoded.

        They don't if two symbols that meet at the border merge before either merges inwards.
        """
        lefts, rights, rank = self._edge(left, 1), self._edge(right, 0), self.ranks.get
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            crossing = rank((a, b), NEVER)
            if crossing < a_until and crossing <= b_until and crossing != NEVER:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_fits`` for numbered tokens. A pair is judged again only after another has taken its slot."""
        pairs = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slots = _slots(pairs)
        fit, new = self._pairs_fit[slots], np.flatnonzero(self._pairs[slots] != pairs)
        if len(new):
            judged, back = np.unique(pairs[new], return_inverse=True)
            numbered = self._numbered
            found = np.array([self._fits(numbered[p >> 32], numbered[p & 0xFFFFFFFF]) for p in judged.tolist()])
            fit[new] = found[back]
            # Of pairs that share a slot, one is kept.
            kept, first = np.unique(_slots(judged), return_index=True)
            self._pairs[kept], self._pairs_fit[kept] = judged[first], found[first]
        return fit

    def _side_by_side(self, pieces: Sequence[bytes]) -> list[bytes]:
        """What ``byte_prefixes`` gives for each short piece, one byte a count. The pieces are ordered by length."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes[-1])
        data = np.zeros((width, len(pieces)), np.uint8)
        ends = sizes.cumsum()
        rows = np.repeat(np.arange(len(pieces)), sizes)
        data[np.arange(ends[-1]) - (ends - sizes)[rows], rows] = np.frombuffer(b"".join(pieces), np.uint8)
        # sums[i] hashes the first i bytes, so a difference hashes any run of them.
        sums = np.zeros((width + 1, len(pieces)), np.uint64)
        for i in range(width):
            sums[i + 1] = sums[i] * _BASE + self._digits[data[i]]
        last, counts = np.zeros(sums.shape, np.int32), np.zeros(sums.shape, np.uint8)
        for end in range(1, width + 1):
            left = np.arange(np.searchsorted(sizes, end), len(pieces))
            for start in range(max(0, end - self.longest), end):
                runs = sums[end, left] - sums[start, left] * self._powers[end - start]
                likely = np.flatnonzero(self._marked[_slots(runs)])
                token = np.minimum(np.searchsorted(self._by_hash, runs[likely]), len(self._by_hash) - 1)
                right = self._by_hash[token] == runs[likely]
                likely, token = likely[right], token[right]
                if start and len(likely):
                    fit = self._all_fit(last[start, left[likely]], token)
                    likely, token = likely[fit], token[fit]
                if len(likely):
                    row = left[likely]
                    last[end, row], counts[end, row] = token, counts[start, row] + 1
                    left = np.delete(left, likely)
                    if not len(left):
                        break
            if len(left):
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1, left[0]]}")
        flat, step = counts.T.tobytes(), width + 1
        return [flat[i * step : i * step + n + 1] for i, n in enumerate(sizes.tolist())]

    def byte_prefixes(self, data: bytes) -> list[int]:
        """Tokens of ``data[:i]`` for every i, ``data`` being one piece."""
        last, counts, tokens = [b""], [0], self.tokens
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in tokens:
                    if start and not self._fits(last[start], token):
                        continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")
        return counts

    def _piece(self, piece: str) -> bytes | list[int]:
        """Tokens of every byte prefix of a piece."""
        found = self._pieces.get(piece)
        return self.byte_prefixes(piece.encode()) if found is None else found

    def _character_prefixes(self, piece: str) -> bytes | list[int]:
        """Tokens of every prefix of whole characters."""
        counts = self._piece(piece)
        if piece.isascii():
            return counts
        return [counts[i] for i in accumulate((len(c.encode()) for c in piece), initial=0)]

    def _learn(self, chunks: list[str]) -> None:
        """Count the prefixes of all short pieces not met before, and sum up the chunks."""
        if len(self._pieces) >= CACHED_PIECES:
            self._pieces.clear()
        cut = list(map(PIECES.findall, chunks))
        known = self._pieces
        new = [(p.encode(), p) for p in set(chain.from_iterable(cut)).difference(known)]
        short = sorted((pair for pair in new if len(pair[0]) <= SHORT), key=lambda pair: len(pair[0]))
        for start in range(0, len(short), SIDE_BY_SIDE):
            data, pieces = zip(*short[start : start + SIDE_BY_SIDE])
            known.update(zip(pieces, self._side_by_side(data)))
        long = {p: self.byte_prefixes(data)[-1] for data, p in new if len(data) > SHORT}
        self._chunks.update(zip(chunks, [sum([known[p][-1] if p in known else long[p] for p in pieces]) for pieces in cut]))

    def count_all(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; special strings in it are one token each, as the library has it."""
        parts = [self._cut.split(text or "") if self._cut else [text or ""] for text in texts]
        cut = [[c for part in split for c in CHUNKS.findall(part)] if len(split) > 1 else CHUNKS.findall(split[0]) for split in parts]
        known = self._chunks
        if len(known) >= CACHED_CHUNKS:
            known.clear()
        new = list(set(chain.from_iterable(cut)).difference(known))
        self._learn(new)
        totals = [sum(map(known.__getitem__, chunks)) + len(split) - 1 for chunks, split in zip(cut, parts)]
        for chunk in new:
            if len(chunk) > SHORT:
                del known[chunk]
        return totals

    def count(self, text: str | None) -> int:
        return self.count_all([text])[0]

    def prefix_counts(self, text: str | None) -> list[int]:
        """Tokens of ``text[:i]`` for every i from 0 to the length of the text."""
        text = text or ""
        counts, base, part_start = [0], 0, 0
        specials = [(m.start(), m.end()) for m in self._cut.finditer(text)] if self._cut else []
        for start, end in [*specials, (len(text), len(text))]:
            anchor, anchor_base = part_start, base
            # A cut inside white space and the character behind it lets the run join, so runs are counted whole.
            for m in CHUNKS.finditer(text, part_start, start):
                chunk, anchor, anchor_base = m.group(), m.start(), base
                blank = len(chunk) - len(chunk.lstrip(_BLANKS))
                if blank:
                    counts += [base + n for n in self._character_prefixes(chunk[:blank])[1:]]
                pieces = list(PIECES.finditer(chunk))
                for p in pieces:
                    piece, before = p.group(), base
                    inner = self._character_prefixes(piece)
                    base += inner[-1]
                    for i in range(max(1, blank - p.start() + 1), len(piece) + 1):
                        whole = i == len(piece) or piece[0] != "'"
                        counts.append(before + (inner[i] if whole else self.count(piece[:i])))
            for cut in range(start + 1, end):
                counts.append(anchor_base + self.count(text[anchor:cut]))
            if end > start:
                base += 1
                counts.append(base)
            part_start = end
        return counts


def longest_prefix(counts: list[int], budget: int) -> int:
    """How many characters of a text fit into ``budget`` tokens, given its prefix counts.

    Counts can fall by a token when a character completes a longer one, so the answer is the last
    prefix that fits, found from the running minimum of the counts behind it.
    """
    least, floor = [0] * len(counts), counts[-1]
    for i in range(len(counts) - 1, -1, -1):
        floor = least[i] = min(floor, counts[i])
    return bisect_right(least, budget) - 1


@lru_cache(4)
def counter(vocabulary: str) -> PrefixCounter:
    """The counter of a vocabulary text; one for each Python worker, so that what it has counted is kept."""
    return PrefixCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = 1024, keep_text: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(texts: list[str | None]) -> list:
        tokens = counter(shared.value).count_all(texts)
        return [[len((t or "").encode()) for t in texts], tokens, [n > limit for n in tokens]]

    fields = {"n_bytes": T.LongType(), "n_tokens": T.LongType(), "over_limit": T.BooleanType()}
    return map_texts(docs, text, counted, fields, keep_text)


def prefix_table(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace the text by ``prefix_tokens``: the token count of each of its prefixes, the empty one first."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = {"prefix_tokens": T.ArrayType(T.IntegerType())}
    return map_texts(docs, text, lambda texts: [[counter(shared.value).prefix_counts(t) for t in texts]], fields)


def within_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """Add ``n_chars_kept``: how many characters of each text fit into ``budget`` tokens, from stored counts alone."""
    last = F.array_max(F.transform("prefix_tokens", lambda n, i: F.when(n <= budget, i)))
    return prefixes.withColumn("n_chars_kept", last)
