"""Reading the nine warehouse inputs with their declared schemas.

A source is either a folder (or URI) holding one Parquet dataset per table, named
``<table>.parquet`` unless a ``{name}`` template is given, or a mapping from table name to an
already loaded DataFrame (a catalog table, a JDBC read, a test frame). Every input is conformed to
its declared schema: column names match case-insensitively, present columns are cast to the
declared type when they differ, absent optional columns become typed NULLs, and a missing required
column stops the job before any report is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsight.schemas import INPUT_NAMES, SPECS, TableSpec

Source = str | Mapping[str, DataFrame]


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that the reports need."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = dict(missing)
        detail = "; ".join(f"{name}: {', '.join(cols)}" for name, cols in self.missing.items())
        super().__init__(f"required columns are missing: {detail}")


def table_path(source: str, name: str) -> str:
    if "{name}" in source:
        return source.format(name=name)
    return f"{source.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """The input as stored, before conforming. Reading a Parquet schema touches only footers."""
    if isinstance(source, Mapping):
        return source[name]
    return spark.read.parquet(table_path(source, name))


def read_raws(spark: SparkSession, source: Source, names: Iterable[str]) -> dict[str, DataFrame]:
    """The inputs as stored. Footer reads (one small Spark job per table) run concurrently."""
    names = list(names)
    if isinstance(source, Mapping) or len(names) < 2:
        return {name: read_raw(spark, source, name) for name in names}
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        frames = list(pool.map(lambda name: read_raw(spark, source, name), names))
    return dict(zip(names, frames))


def missing_required(df: DataFrame, spec: TableSpec) -> list[str]:
    present = {f.name.lower() for f in df.schema.fields}
    return [c for c in spec.required if c.lower() not in present]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the declared schema of ``spec`` (names, order and types).

    A table already stored with exactly the declared columns is returned as it is.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in spec.schema.fields]:
        return df
    actual = {f.name.lower(): f for f in df.schema.fields}
    columns: list[Column] = []
    for field in spec.schema.fields:
        found = actual.get(field.name.lower())
        if found is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif found.dataType == field.dataType:
            columns.append(F.col(f"`{found.name}`").alias(field.name))
        else:
            columns.append(_cast(F.col(f"`{found.name}`"), found.dataType, field.dataType).alias(field.name))
    return df.select(*columns)


def _cast(column: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DateType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(column)
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        return F.to_timestamp_ntz(F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return column.cast(target)


def load_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    spec = SPECS[name]
    raw = read_raw(spark, source, name)
    missing = missing_required(raw, spec)
    if missing:
        raise MissingColumnsError({name: missing})
    return conform(raw, spec)


def load_tables(spark: SparkSession, source: Source, names: Iterable[str] = INPUT_NAMES) -> dict[str, DataFrame]:
    """Load and conform the named inputs; raise before returning if any lacks a required column."""
    names = list(names)
    raws = read_raws(spark, source, names)
    missing = {name: cols for name in names if (cols := missing_required(raws[name], SPECS[name]))}
    if missing:
        raise MissingColumnsError(missing)
    return {name: conform(raws[name], SPECS[name]) for name in names}


def inputs_report(spark: SparkSession, source: Source, fail_on_missing: bool = True) -> DataFrame:
    """One row per input: ``table_name``, ``row_count`` and ``missing_columns``.

    ``missing_columns`` lists the absent required columns in declared order. With
    ``fail_on_missing`` (the default) the job stops instead of reporting a table that lacks one.
    Row counts come from one Spark job: the nine counts are unioned global aggregates, which a
    Parquet scan answers from row-group metadata without reading column data.
    """
    raws = read_raws(spark, source, INPUT_NAMES)
    missing = {name: missing_required(raws[name], SPECS[name]) for name in INPUT_NAMES}
    if fail_on_missing and any(missing.values()):
        raise MissingColumnsError({k: v for k, v in missing.items() if v})
    counts = None
    for name in INPUT_NAMES:
        part = raws[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            F.array(*[F.lit(c) for c in missing[name]]).cast("array<string>").alias("missing_columns"),
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts
