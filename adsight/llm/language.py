"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Runs of one to three characters are hashed into ``BUCKETS`` features. Training follows the
regularised leader (FTRL-proximal) with L1 and L2 penalties, so most weights are exactly zero; a
temperature fitted on rows left out of training then makes the scores match observed accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import map_texts, smallest_hashes

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
UNDETERMINED = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram buckets of the lower-cased text and how often each occurs; both empty without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = _letters()[points]
    if not letters.any():
        return np.empty(0, np.int32), np.empty(0, np.float32)
    one = np.where(letters, points, 32).astype(np.uint32)
    one = np.concatenate(([np.uint32(32)], one, [np.uint32(32)]))
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
    three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
    counts = np.zeros(BUCKETS, np.int64)
    for order, grams in enumerate((one, two, three), start=1):
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0xC2B2AE35) + np.uint32(order * 0x27D4EB2F)
        counts += np.bincount((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found].astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in label order, inverse document frequencies, weights per bucket and language, biases, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets, counts = ngram_counts(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        share = _softmax((_tfidf(buckets, counts, self.idf) @ self.weights[buckets] + self.bias) / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _tfidf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[buckets]
    return values / np.sqrt((values * values).sum())


def train(
    rows: list[tuple[str, np.ndarray, np.ndarray]], alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 3
) -> LanguageModel:
    """Fit on (language, buckets, counts) rows. Every fifth row calibrates the temperature instead."""
    rows = [r for r in rows if len(r[1])]
    languages = sorted({r[0] for r in rows})
    seen = np.zeros(BUCKETS, np.int64)
    for _, buckets, _ in rows:
        seen[buckets] += 1
    idf = (np.log((1 + len(rows)) / (1 + seen)) + 1).astype(np.float32)
    examples = [(languages.index(name), buckets, _tfidf(buckets, counts, idf)) for name, buckets, counts in rows]
    held = examples[4::5]
    fitted = [e for i, e in enumerate(examples) if i % 5 != 4]

    # Row BUCKETS is the bias, a feature that is always one.
    z = np.zeros((BUCKETS + 1, len(languages)))
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(fitted)):
            label, buckets, values = fitted[i]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    return LanguageModel(languages, idf, w[:-1].astype(np.float32), w[-1], _temperature(held, w))


def _temperature(held: list[tuple[int, np.ndarray, np.ndarray]], w: np.ndarray) -> float:
    """The divisor of the scores, between 1/20 and 20, under which the held rows are likeliest."""
    if not held:
        return 1.0
    scores = np.array([values @ w[buckets] + w[-1] for _, buckets, values in held])
    labels = np.array([label for label, _, _ in held])

    def loss(t: float) -> float:
        return float(-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=loss))


def fit(docs: DataFrame, label: str = "lang", text: str = "text", key: str = "doc_id", per_language: int = 1000) -> LanguageModel:
    """Train on at most ``per_language`` rows of each label, the ones with the smallest key hashes.

    Rows without a label are left out. Only hashed n-gram counts of the sample, at most ``BUCKETS``
    numbers a row, reach the driver. Without labelled rows the model answers ``und`` to everything.
    """
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    chosen = smallest_hashes(labelled.select(label, key), key, per_language, label).distinct()
    # At most ``per_language`` keys of each label, so the texts need not move.
    sample = labelled.select(label, key, text).join(F.broadcast(chosen), [label, key], "left_semi")

    def counted(texts: list[str | None]) -> list:
        found = [ngram_counts(t) for t in texts]
        return [[f[0].tolist() for f in found], [f[1].tolist() for f in found]]

    fields = {"buckets": T.ArrayType(T.IntegerType()), "counts": T.ArrayType(T.FloatType())}
    table = map_texts(sample, text, counted, fields).orderBy(F.xxhash64(key), key).toArrow()
    columns = (table.column(label).to_pylist(), table.column("buckets"), table.column("counts"))
    return train([(str(name), b.values.to_numpy(), c.values.to_numpy()) for name, b, c in zip(*columns)])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its calibrated probability) to every row.

    A null text, or one without a letter, gets ``und`` with score 0. Repeated rows get equal answers.
    """
    def predicted(texts: list[str | None]) -> list:
        return list(zip(*map(model.predict, texts)))

    return map_texts(docs, text, predicted, {"lang_pred": T.StringType(), "score": T.DoubleType()}, keep_text)
