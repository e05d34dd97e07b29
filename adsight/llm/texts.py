"""Shared helpers: running a Python function over whole texts in Arrow batches, and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from adsight.sinks.publish import ensure_checkpoint_dir, work_root

ROWS_AT_ONCE = 512
BYTES_AT_ONCE = 8 << 20
SLICES = 16


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``ROWS_AT_ONCE`` rows and ``BYTES_AT_ONCE`` bytes of text, or a single longer row."""
    ends = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + BYTES_AT_ONCE
        stop = max(start + 1, min(start + ROWS_AT_ONCE, int(np.searchsorted(ends, limit, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, written to the shared checkpoint folder and read back, so lost executors cost no recomputation."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def map_texts(
    frame: DataFrame, text: str, compute: Callable[..., list], fields: dict[str, T.DataType], keep_text: bool = False, beside: str | None = None
) -> DataFrame:
    """Add the columns ``compute`` returns for each whole text, at most a few hundred rows or a few megabytes at a time.

    ``compute`` gets a list of texts, and the values of the column ``beside`` if one is named, and returns one
    sequence (list, NumPy or Arrow array) for each entry of ``fields``. Other columns pass through; one that shares a name with a new column is
    replaced. The text column is dropped unless ``keep_text``.
    """
    kept = [f for f in frame.schema.fields if f.name not in fields and (keep_text or f.name != text)]
    names = [f.name for f in kept]
    frame = frame.select([frame[n] for n in names] + [frame[text].cast("string").alias("~text")])
    types = [to_arrow_type(t) for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, len(names)):
                found = compute(part.column(len(names)).to_pylist(), *([part.column(names.index(beside)).to_pylist()] if beside else []))
                columns = [c if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(found, types)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(names)] + columns, names=[*names, *fields])

    added = [T.StructField(name, kind) for name, kind in fields.items()]
    return frame.mapInArrow(run, T.StructType([*kept, *added]))


def stored(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """The frame, written as Parquet below the shared checkpoint folder and read back; more compact than a checkpoint.

    Like a checkpoint of an ended session, the files stay until the cluster's own clean-up.
    """
    path = f"{work_root(frame.sparkSession)}/tables/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def smallest_hashes(frame: DataFrame, key: str, most: int, group: str | None = None) -> DataFrame:
    """At most ``most`` rows with the smallest hashes of ``key``, of each ``group`` if one is named.

    Rows are ranked within slices of the hashes first, so that no task ranks more than a few times as
    many as it keeps, however many there are.
    """
    order = [F.xxhash64(key), F.col(key)]
    within = [group] if group else []
    for part in ([*within, F.pmod(order[0], F.lit(SLICES))], within or [F.lit(0)]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        frame = frame.withColumn("~rank", rank).where(F.col("~rank") <= most).drop("~rank")
    return frame


def numbered(frame: DataFrame) -> DataFrame:
    """The frame, stored with a number in ``~row`` that no other row has, whatever keys the rows share or lack."""
    return stored(frame.withColumn("~row", F.monotonically_increasing_id()), "zstd")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, mapped to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
