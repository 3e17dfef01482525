"""Generic readers and writers: columnar files, CSV, JSON, databases and regular calendars."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tablekit.functions.time import micros_between


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet table ``name`` under ``base``; selecting ``columns`` here lets the scan prune."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet files with a known schema; no rows where ``path`` does not exist yet.

    Any other fault is raised, so damaged state never passes for a fresh start.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Parquet or ORC files (with partition discovery), optionally projected."""
    df = spark.read.format(fmt).load(path)
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True,
             encoding: str = "UTF-8", na_values: Sequence[str] = (), on_bad: str = "flag") -> DataFrame:
    """Delimited text with a fixed schema.

    ``on_bad``: 'fail' raises on a malformed row, 'drop' drops it, 'flag' keeps it with its raw
    text in ``_corrupt_record``.  Every token in ``na_values`` reads as NULL, in columns of any type.
    """
    if na_values:
        return _typed_csv(spark, path, schema, {"sep": sep, "header": header, "encoding": encoding, "escape": '"', "multiLine": True},
                          [t.lower() for t in na_values], on_bad)
    mode = {"fail": "FAILFAST", "drop": "DROPMALFORMED", "flag": "PERMISSIVE"}[on_bad]
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding) \
        .option("mode", mode).option("multiLine", True).option("escape", '"')
    ddl = schema
    if on_bad == "flag":
        ddl = f"{schema}, _corrupt_record string"
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.schema(ddl).csv(path)


def _typed_csv(spark: SparkSession, path: str, schema: str, options: dict, tokens: list[str], on_bad: str) -> DataFrame:
    """Read every column as text, drop the missing-value tokens, then cast."""
    fields = spark.createDataFrame([], schema).schema.fields
    text = T.StructType([*(T.StructField(f.name, T.StringType()) for f in fields), T.StructField("_corrupt_record", T.StringType())])
    raw = spark.read.options(**options).option("columnNameOfCorruptRecord", "_corrupt_record").schema(text).csv(path)
    known = {f.name: F.when(~F.lower(F.trim(F.col(f.name))).isin(tokens), F.col(f.name)) for f in fields}
    typed = {f.name: known[f.name] if f.dataType == T.StringType() else F.trim(known[f.name]).try_cast(f.dataType) for f in fields}
    wrong = F.col("_corrupt_record").isNotNull()
    for f in fields:
        wrong = wrong | (known[f.name].isNotNull() & typed[f.name].isNull())
    line = F.coalesce("_corrupt_record", F.concat_ws(options["sep"], *[F.coalesce(f.name, F.lit("")) for f in fields]))
    rows = raw.select(*[c.alias(n) for n, c in typed.items()], F.when(wrong, line).alias("_corrupt_record"))
    if on_bad == "flag":
        return rows
    if on_bad == "fail":
        kept = F.when(F.col("_corrupt_record").isNull(), True).otherwise(F.raise_error(F.concat(F.lit("malformed row: "), "_corrupt_record")).cast("boolean"))
        return rows.where(kept).drop("_corrupt_record")
    return rows.where("_corrupt_record is null").drop("_corrupt_record")


def read_json(spark: SparkSession, path: str, schema: str, lines: bool = True) -> DataFrame:
    """JSON lines (default) or whole-file JSON documents, with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", not lines).json(path)


def read_sql(spark: SparkSession, url: str, table: str, partition_col: str | None = None,
             bounds: tuple[int, int] | None = None, n: int = 8, properties: dict | None = None) -> DataFrame:
    """A database table read over JDBC, in ``n`` parallel key ranges of ``partition_col``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_col is not None:
        lo, hi = bounds
        reader = reader.option("partitionColumn", partition_col).option("lowerBound", lo) \
            .option("upperBound", hi).option("numPartitions", n)
    return reader.load()


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: Sequence[str] = (), options: dict | None = None) -> None:
    """Write ``df`` as Parquet, ORC, CSV or JSON files (optionally partitioned), or over JDBC."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        # Spark's CSV writer trims values unless told not to; keep them exactly as they are.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if fmt == "jdbc":
        writer.format("jdbc").option("dbtable", target).save()
        return
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)


def date_range(spark: SparkSession, start: str, end: str, unit: str = "HOUR", step: int = 1,
               name: str = "ts") -> DataFrame:
    """Regular calendar of naive timestamps from ``start`` to ``end``, both ends included."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    unit_us = {"SECOND": 1_000_000, "MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}[unit]
    n = spark.range(1).select((micros_between(lo, hi) / F.lit(unit_us)).cast("long").alias("n")).first()["n"]
    return spark.range(0, n // step + 1).select(
        F.timestamp_add(unit, F.col("id") * step, lo).alias(name))
