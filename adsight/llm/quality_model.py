"""Quality classifier: histogram gradient-boosted trees over statistics of each document.

Each statistic is cut into at most 255 bins by its quantiles; trees grow level by level on summed
gradients per bin. The fitted trees are flattened into arrays, so NumPy walks all rows down all
trees at once.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import map_texts, smallest_hashes

STATISTICS = [
    "log_words", "mean_word", "long_word_share", "distinct_word_share", "top_word_share", "upper_share", "digit_share",
    "space_share", "symbol_share", "comma_share", "stop_share", "bar_share", "bang_share", "other_punct_share", "non_ascii_share",
    "words_a_line", "short_line_share", "repeated_line_share", "stopped_line_share", "log_longest_line",
]


def statistics(text: str | None) -> list[float]:
    """The ``STATISTICS`` of a whole text; all zero for a null or blank one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    size, n = len(data), len(words)
    at = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, n)
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    sizes = [len(line) for line in lines]
    share = lambda chars: float(at[list(chars)].sum()) / size
    punctuation = share(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    symbols, comma, stop, bar, bang = share(b"#*$%&<>"), share(b","), share(b"."), share(b"|"), share(b"!")
    return [
        float(np.log1p(n)), float(lengths.mean()), float((lengths > 12).mean()), len(seen) / n, max(seen.values()) / n,
        float(at[65:91].sum()) / size, float(at[48:58].sum()) / size, share(b" \t\n\r\x0b\x0c"), symbols, comma, stop, bar, bang,
        punctuation - symbols - comma - stop - bar - bang, float(at[128:].sum()) / size,
        n / len(lines), sum(s < 20 for s in sizes) / len(lines), 1 - len(set(lines)) / len(lines),
        sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines), float(np.log1p(max(sizes))),
    ]


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth as arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes; a row goes right if its value is greater
    leaf: np.ndarray  # trees x leaves
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            inner = self.feature.shape[1]
            trees, at = np.arange(len(self.feature)), np.zeros((len(rows), len(self.feature)), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                values = np.take_along_axis(rows, self.feature[trees, at], axis=1)
                at = 2 * at + 1 + (values > self.cut[trees, at])
            total += self.leaf[trees, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, l2: float = 1.0) -> BoostedTrees:
    """Boost log-loss trees on binned statistics. With one class or no rows, the score is a constant."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(prior / (1 - prior)))
    empty = BoostedTrees(np.zeros((0, 2**depth - 1), np.int64), np.zeros((0, 2**depth - 1)), np.zeros((0, 2**depth)), base)
    if len(set(labels.tolist())) < 2:
        return empty
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, 255)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)])
    total = np.full(len(rows), base)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        feature, cut = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            best = np.full(nodes, 1e-6)
            for f in range(width):
                slot = (at - first) * 256 + bins[f]
                g = np.bincount(slot, gradient, nodes * 256).reshape(nodes, 256).cumsum(axis=1)
                h = np.bincount(slot, hessian, nodes * 256).reshape(nodes, 256).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + l2) + (g_all - g) ** 2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
                gain[(h < 1) | (h_all - h < 1)] = 0
                gain[:, len(cuts[f]) :] = 0
                where = gain.argmax(axis=1)
                for node in np.flatnonzero(gain[np.arange(nodes), where] > best):
                    best[node] = gain[node, where[node]]
                    feature[first + node], cut[first + node] = f, cuts[f][where[node]]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), feature[at]] > cut[at])
        leaf_of = at - (2**depth - 1)
        leaf = rate * np.bincount(leaf_of, gradient, 2**depth) / (np.bincount(leaf_of, hessian, 2**depth) + l2)
        total += leaf[leaf_of]
        out.append((feature, cut, leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*out)), base)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id", sample: int = 20_000) -> BoostedTrees:
    """Train on at most ``sample`` labelled documents, the ones with the smallest key hashes.

    ``labels`` holds the key and a 0/1 label; null keys and labels are left out. Only the sample's
    statistics, ``len(STATISTICS)`` numbers a row, reach the driver.
    """
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("~label"))
    # At most ``sample`` keys, so the texts need not move.
    labelled = docs.select(key, text).join(F.broadcast(smallest_hashes(chosen, key, sample)), key)
    table = _described(labelled, text).orderBy(F.xxhash64(key), key, "~label").toArrow()
    rows = np.array(table.column("statistics").to_pylist(), dtype=float).reshape(-1, len(STATISTICS))
    return train(rows, table.column("~label").to_numpy())


def _described(docs: DataFrame, text: str) -> DataFrame:
    return map_texts(docs, text, lambda texts: [[statistics(t) for t in texts]], {"statistics": T.ArrayType(T.DoubleType())})


def score(docs: DataFrame, model: BoostedTrees, text: str = "text", threshold: float = 0.7, keep_text: bool = False) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted`` (1 from ``threshold`` on) to every row.

    Null and blank texts have all-zero statistics and are scored like any other.
    """
    def scored(texts: list[str | None]) -> list:
        found = model.predict(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS)))
        return [found, (found >= threshold).astype(np.int32)]

    return map_texts(docs, text, scored, {"score": T.DoubleType(), "predicted": T.IntegerType()}, keep_text)
