"""Reading query results from a relational database through Spark's JDBC source.

The result keeps the column names the database reports. Without partitioning options the query
runs once; with ``partition_column``, ``lower_bound``, ``upper_bound`` and ``num_partitions`` Spark
issues one range-restricted query per partition, in parallel. Connection and query failures
raise; they never turn into an empty result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    **options: str,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in options.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) detail_result")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def read_detail(
    spark: SparkSession,
    url: str,
    query: str,
    as_of: dt.date | None = None,
    days: int | None = None,
    **options,
) -> DataFrame:
    """Load the ad detail computed by the database's own ``query``.

    The query is the warehouse's dialect of the detail; ``{cutoff}``, when present, is replaced by
    the ISO date ``as_of - days`` so the database applies the look-back.
    """
    if "{cutoff}" in query:
        if as_of is None:
            raise ValueError("the query needs a cutoff; pass as_of")
        query = query.replace("{cutoff}", (as_of - dt.timedelta(days=days if days is not None else 90)).isoformat())
    return read_jdbc(spark, url, query, **options)
