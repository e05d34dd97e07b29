"""SentencePiece encoding and decoding for merge-type vocabularies.

Neighbouring symbols whose joined text is a piece wait in an agenda ordered by score, leftmost first
among equals; the best pair merges and offers its new neighbours. What no merge covers is spelled in
byte pieces. Short chunks of text are merged side by side, thousands at once, and every newly met one
is checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adsight.llm.texts import map_texts

SPACE = "▁"  # stands for a blank in the vocabulary
CACHED_CHUNKS = 400_000
SHORT = 64
SIDE_BY_SIDE = 8192
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encoder of one serialised model, which must be of the BPE type with byte pieces and no normalisation table."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = library.vocab_size()
        pieces = range(self.size)
        plain = [i for i in pieces if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.scores = {library.id_to_piece(i): (-library.get_score(i), i) for i in plain}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in pieces if library.is_byte(i)}
        #: Characters side by side in some piece; no merge joins others, so texts fall apart between them.
        self.inner = {piece[i : i + 2] for piece in self.scores for i in range(len(piece) - 1)}
        self.cut_at_space = not any(pair[1] == SPACE != pair[0] for pair in self.inner)
        self._chunks: dict[str, bytes] = {}
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Number all symbols, and list the pairs that merge with their cost and result.

        Pieces keep their ids. Characters that only occur inside pieces follow, and then one number
        for all characters that never merge.
        """
        numbers = {piece: i for piece, (_, i) in self.scores.items()}
        for char in sorted({c for piece in self.scores for c in piece} - numbers.keys()):
            numbers[char] = self.size + len(numbers)
        self.lone = max(numbers.values(), default=0) + 1
        self.numbers = np.full(0x110000, self.lone, np.int32)
        for symbol, number in numbers.items():
            if len(symbol) == 1:
                self.numbers[ord(symbol)] = number
        pairs = [
            (numbers[piece[:i]] << 32 | numbers[piece[i:]], cost, joined)
            for piece, (cost, joined) in self.scores.items()
            for i in range(1, len(piece))
            if piece[:i] in numbers and piece[i:] in numbers
        ]
        pairs.append((self.lone << 32 | self.lone, np.inf, self.lone))  # so that the list is never empty
        keys, costs, joined = zip(*sorted(pairs))
        self.pairs, self.costs, self.joined = np.array(keys, np.int64), np.array(costs), np.array(joined, np.int32)

    def _side_by_side(self, chunks: list[str]) -> list[bytes]:
        """Ids of short chunks, each with an agenda of its own: every round merges the best pair of each chunk."""
        width = max(map(len, chunks))
        points = np.array(chunks, f"<U{width}").view("<u4").reshape(len(chunks), width)
        # Columns 0 and width + 1 and what lies behind a chunk hold no symbol and merge with nothing.
        symbols = np.full((len(chunks), width + 2), self.lone, np.int32)
        symbols[:, 1:-1] = self.numbers[points]
        there = np.zeros(symbols.shape, bool)
        there[:, 1:-1] = points > 0
        symbols[~there] = self.lone
        columns = np.arange(width + 2)
        before, after = np.tile(columns - 1, (len(chunks), 1)), np.tile(columns + 1, (len(chunks), 1))

        def look_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys = left.astype(np.int64) << 32 | right
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            return np.where(self.pairs[at] == keys, self.costs[at], np.inf), self.joined[at]

        agenda, joined = np.full(symbols.shape, np.inf), np.zeros(symbols.shape, np.int32)
        agenda[:, :-1], joined[:, :-1] = look_up(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(chunks))
        while True:
            left = agenda[rows].argmin(axis=1)  # the leftmost among equals
            merging = agenda[rows, left] < np.inf
            rows, left = rows[merging], left[merging]
            if not len(rows):
                break
            right = after[rows, left]
            behind, ahead = after[rows, right], before[rows, left]
            symbols[rows, left], there[rows, right], agenda[rows, right] = joined[rows, left], False, np.inf
            after[rows, left], before[rows, behind] = behind, left
            agenda[rows, left], joined[rows, left] = look_up(symbols[rows, left], symbols[rows, behind])
            agenda[rows, ahead], joined[rows, ahead] = look_up(symbols[rows, ahead], symbols[rows, left])
        ids = symbols[there].astype("<u4").tobytes()
        ends = (4 * there.sum(axis=1).cumsum()).tolist()
        out = [ids[a:b] for a, b in zip([0, *ends], ends)]
        for row in np.flatnonzero((there & (symbols >= self.size)).any(axis=1)).tolist():
            at = np.flatnonzero(there[row])
            spelled = [[s] if s < self.size else [self.bytes[b] for b in chunks[row][i - 1].encode()] for i, s in zip(at.tolist(), symbols[row, at].tolist())]
            out[row] = np.array(sum(spelled, []), "<u4").tobytes()
        return out

    def _agenda(self, text: str) -> list[int]:
        """Ids of a stretch by merging its best-scored pair again and again."""
        scores, symbols, n = self.scores, list(text), len(text)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            joined = symbols[left] + symbols[right]
            if joined in scores:
                heapq.heappush(agenda, (scores[joined][0], left, right, joined))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                offer(left, after[left])
            if before[left] >= 0:
                offer(before[left], left)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            ids += [scores[symbol][1]] if symbol in scores else [self.bytes[b] for b in symbol.encode()]
        return ids

    def _long(self, chunk: str) -> bytes:
        """Ids of a chunk of any length, cut wherever no merge can join its characters."""
        ids: list[int] = []
        start, inner = 0, self.inner
        for end in range(1, len(chunk) + 1):
            if end == len(chunk) or chunk[end - 1 : end + 1] not in inner:
                ids += self._agenda(chunk[start:end])
                start = end
        return np.array(ids, "<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Encode short chunks not met before, and compare them with the library in one call."""
        new = sorted(chunks, key=len)
        for start in range(0, len(new), SIDE_BY_SIDE):
            part = new[start : start + SIDE_BY_SIDE]
            found = self._side_by_side(part)
            self._compare(part, found)
            self._chunks.update(zip(part, found))

    def _compare(self, chunks: list[str], found: list[bytes]) -> None:
        """Raise an error unless the library gives the same ids. It puts the first blank before each chunk itself."""
        expected = self.library.encode([c[1:] for c in chunks], num_threads=1)
        if b"".join(found) != np.fromiter(chain.from_iterable(expected), "<u4").tobytes():
            raise ValueError("chunks are encoded otherwise than by the library")

    def encode_bytes(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers; a null text counts as empty."""
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        cut = [_CHUNKS.findall(text) if self.cut_at_space else [text] if text else [] for text in marked]
        known = self._chunks
        if len(known) >= CACHED_CHUNKS:
            known.clear()
        new = set(chain.from_iterable(cut)).difference(known)
        # Chunks that the library would trim or that hold a zero character go the same way as long ones.
        short = {c for c in new if len(c) <= SHORT and c[0] == SPACE != c and "\0" not in c}
        self._learn(short)
        known.update((c, self._long(c)) for c in new - short)
        long = [c for c in new - short if c != SPACE]  # the library gives no ids for a lone blank, which it takes for an empty text
        self._compare(long, [known[c] for c in long])
        out = [b"".join([begin, *map(known.__getitem__, chunks), end]) for chunks in cut]
        for chunk in new - short:
            if len(chunk) > SHORT:
                del known[chunk]
        return out

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text between the begin and end ids; a null text counts as empty."""
        return [np.frombuffer(ids, "<u4").tolist() for ids in self.encode_bytes(texts)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(4)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a serialised model; one for each Python worker, so that what it has encoded is kept."""
    return PieceEncoder(model)


def encode(docs: DataFrame, model: bytes, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``ids``: each whole text as piece ids, begin and end ids included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, lambda texts: [encoder(shared.value).encode(texts)], {"ids": T.ArrayType(T.IntegerType())}, keep_text)


def round_trip(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Encode and decode every whole text, and replace it by ``n_tokens`` and digests of the ids and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def digests(texts: list[str | None]) -> list:
        pieces = encoder(shared.value)
        ids = pieces.encode_bytes(texts)
        decoded = [sha256(t.encode()).hexdigest() for t in pieces.decode([np.frombuffer(i, "<u4").tolist() for i in ids])]
        return [[len(i) // 4 for i in ids], [sha256(i).hexdigest() for i in ids], decoded]

    return map_texts(docs, text, digests, {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()})
