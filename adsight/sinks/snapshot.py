"""Stored snapshot of the ad detail, reused until it expires.

Building the detail joins nine tables; dashboards read it many times. A snapshot is keyed by the
source and the report parameters and carries its build time. Within ``ttl_seconds`` of that time
the stored rows are returned unchanged, even if the inputs changed since; afterwards the detail is
rebuilt, written to a new folder and published only once the write has committed, so a failed or
stopped rebuild keeps the previous snapshot readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adsight.sinks import publish
from adsight.schemas import DETAIL_SCHEMA


def cached_detail(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    root: str,
    key: str,
    ttl_seconds: float,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Return the snapshot under ``root`` if fresh, else build, store and return a new one."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    current = publish.latest(spark, root)
    if current is not None and current.key == key and (now - current.built_at).total_seconds() < ttl_seconds:
        return spark.read.schema(DETAIL_SCHEMA).parquet(f"{current.path}/ad_detail")
    run_id = publish.new_run_id(now)
    folder = publish.run_folder(root, run_id)
    publish.write_tables({"ad_detail": build()}, folder)
    publish.mark_published(spark, root, run_id, now, key)
    return spark.read.schema(DETAIL_SCHEMA).parquet(f"{folder}/ad_detail")
