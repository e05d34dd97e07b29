"""Publishing written tables so readers never see a partial run.

A run writes its tables into a fresh folder ``<root>/runs/<run id>/<table>``. Only when every write
has committed does it add a pointer ``<root>/_published/<run id>``: a one-row JSON dataset written
through Spark's output committer, so it appears whole or not at all. Readers take the newest
pointer. A run that fails or is stopped leaves no pointer, so the previous run stays current;
nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORK_SUBDIR = "adsight"

_POINTER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("built_at", T.TimestampNTZType()),
        T.StructField("key", T.StringType()),
    ]
)


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, snapshots and stream checkpoints.

    This is ``spark.checkpoint.dir`` as the cluster configures it; without one, a folder under the
    session's warehouse directory, which is shared table storage on a cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return f"{configured.rstrip('/')}/{WORK_SUBDIR}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{WORK_SUBDIR}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder, else use the work area."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")


def stable_key(*parts: object) -> str:
    """A short, stable folder name for a parameter combination."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode("utf-8")).hexdigest()[:16]


def new_run_id(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Published:
    run_id: str
    path: str
    built_at: dt.datetime
    key: str


def latest(spark: SparkSession, root: str) -> Published | None:
    """The newest published run under ``root``, or None when nothing was published yet."""
    try:
        pointers = spark.read.schema(_POINTER_SCHEMA).json(f"{root}/_published/*")
        row = pointers.orderBy(pointers["run_id"].desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if row is None:
        return None
    return Published(row["run_id"], row["path"], row["built_at"], row["key"])


def _pointers(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_POINTER_SCHEMA).json(f"{root}/_published/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_published(spark: SparkSession, root: str, run_id: str) -> bool:
    pointers = _pointers(spark, root)
    return pointers is not None and not pointers.where(pointers["run_id"] == run_id).isEmpty()


def published_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of every published run under ``root``, in run order."""
    pointers = _pointers(spark, root)
    if pointers is None:
        return []
    return [r["path"] for r in pointers.orderBy("run_id").select("path").collect()]


def run_folder(root: str, run_id: str) -> str:
    return f"{root}/runs/{run_id}"


def mark_published(
    spark: SparkSession, root: str, run_id: str, built_at: dt.datetime, key: str = "", path: str | None = None
) -> Published:
    """Add the pointer of a run whose tables are all written (under ``path``, by default its run folder)."""
    path = path or run_folder(root, run_id)
    pointer = spark.createDataFrame([(run_id, path, built_at, key)], _POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("errorifexists").json(f"{root}/_published/{run_id}")
    return Published(run_id, path, built_at, key)


def attempt_folder(root: str, run_id: str) -> str:
    """A fresh folder for one attempt at writing ``run_id``; a retried attempt never reuses it."""
    return run_folder(root, f"{run_id}-{uuid.uuid4().hex[:8]}")


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> None:
    """Write each table to ``folder/<name>``; any failure raises before anything is published."""
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).save(f"{folder}/{name}")
