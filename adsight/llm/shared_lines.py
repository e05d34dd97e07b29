"""Lines that several documents share, found with an index of line hashes in levelled sorted runs.

Texts split at newlines. Lines are compared without ASCII white space at their ends and with A-Z in
lower case; shorter ones than a least length are never compared. Batches of documents are added one
after another: a merge join with the stored runs parts the lines of a batch that the index holds
from the new ones, which become a run of their own. So every line is in one run only, and runs merge
without adding anything up.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.llm.texts import map_texts, numbered, stored

BLANKS = " \t\n\x0b\x0c\r"


def _hashes(lines: list[str], least: int) -> list[bytes | None]:
    """128 bits for each line, nothing for those that are never compared."""
    bare = pc.ascii_trim(pa.array(lines, pa.large_string()), characters=BLANKS)
    bare = pc.if_else(pc.greater_equal(pc.utf8_length(bare), least), pc.ascii_lower(bare), None)
    return [x and xxhash.xxh3_128_digest(x) for x in bare.cast(pa.large_binary()).to_pylist()]


class LineRuns:
    """Every line met so far, in runs sorted by hash. Level n holds runs of about ``width ** n`` batches.

    Batches must not share documents. Lines met again are noted beside the runs with the documents that
    brought them.
    """

    def __init__(self, width: int = 2):
        self.width = width
        self.levels: list[list[DataFrame]] = []
        self.again: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch with the columns ``line`` (hash) and ``document``; a null document is one like any other."""
        # One very common line may fill a third of the batch: documents are told apart before lines gather.
        own = lines.select("line", "document").distinct().groupBy("line").agg(F.count("*").alias("documents"), F.max("document").alias("last"))
        runs = [run for level in self.levels for run in level]
        if runs:
            known = reduce(DataFrame.union, runs).select("line", F.lit(True).alias("known"))
            own = own.join(known.hint("merge"), "line", "left")
        else:
            own = own.withColumn("known", F.lit(None).cast("boolean"))
        batch = stored(own.sortWithinPartitions("line"))
        self.again.append(batch.where("known").drop("known"))
        self._place(batch.where("known is null").drop("known"), 0)

    def _place(self, run: DataFrame, level: int) -> None:
        """Put a run in its level; a full level becomes one run of the next."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.width:
            merged = reduce(DataFrame.union, self.levels[level])
            self.levels[level] = []
            self._place(stored(merged.repartition("line").sortWithinPartitions("line")), level + 1)

    def shared(self, least: int) -> DataFrame:
        """``line`` and the greatest ``last`` document of the lines that at least ``least`` documents hold."""
        met = reduce(DataFrame.union, [run for level in self.levels for run in level] + self.again)
        return met.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last")).where(F.col("documents") >= least)


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 20, least_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Drop lines of ``least_chars`` or more that ``least_documents`` or more hold, except from the one with the greatest key.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text``, replacing columns of these names; all others stay.
    A null text counts as empty, which is one empty line. Rows that share a key, or lack one, count as
    one document, and a missing key as the smallest. Lines that occur again in their own document only
    stay. An empty table gives an empty one.
    """
    rows = numbered(docs)

    def found(texts: list[str | None]) -> list:
        parts = [(x or "").split("\n") for x in texts]
        flat = iter(_hashes([line for lines in parts for line in lines], least_chars))
        return [[list({h for h in (next(flat) for _ in lines) if h}) for lines in parts]]

    lines = map_texts(rows.select("~row", F.col(key).alias("document"), F.col(text).alias("text")), "text", found, {"lines": T.ArrayType(T.BinaryType())})
    lines = stored(lines.select("~row", "document", F.explode("lines").alias("line")))
    index = LineRuns()
    for batch in range(batches):
        index.add(lines.where(F.pmod(F.hash("document"), F.lit(batches)) == batch))
    shared = stored(index.shared(least_documents))
    losing = lines.join(shared, "line").where(~F.col("document").eqNullSafe(F.col("last")))
    losing = losing.groupBy("~row").agg(F.collect_list("line").alias("~losing"))

    def cleaned(texts: list[str | None], losing: list[list[bytes] | None]) -> list:
        kept, counts, dropped = [], [], []
        for text, lost in zip(texts, losing):
            lines = (text or "").split("\n")
            if lost:
                lost = set(lost)
                left = [line for line, h in zip(lines, _hashes(lines, least_chars)) if h not in lost]
            else:
                left = lines
            kept.append("\n".join(left))
            counts.append(len(lines))
            dropped.append(len(lines) - len(left))
        return [counts, dropped, kept]

    added = {"n_lines": T.LongType(), "n_dropped": T.LongType(), "kept_text": T.StringType()}
    return map_texts(rows.join(losing, "~row", "left"), text, cleaned, added, keep_text=True, beside="~losing").drop("~row", "~losing")
