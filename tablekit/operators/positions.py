"""Exact positions of rows in a sort order, without funnelling a group through one task.

``Window.partitionBy(by).orderBy(order)`` puts a whole group in one task, and a window with no
partition key puts the whole table there.  Instead the rows are range-partitioned on
``by + order`` (a very large group then spans many partitions), sorted inside each partition,
and numbered with a partition-local counter.  A small table of row counts per (partition, group)
turns those local numbers into exact positions within the group: its running totals are the
offsets.  That table has at most (#partitions + #groups) rows.

Range partitioning samples its bounds with a seed tied to the plan, so two differently pruned
plans over the same rows can number them differently.  The numbered rows are therefore written
once with a reliable ``checkpoint()`` (under the session's checkpoint folder) and both the run
table and the rows are read from that copy; it also cuts the lineage for recovery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the key columns appear once, from ``left``."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def numbered_runs(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                  partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Range-partition and number rows; return (rows, runs).

    ``rows`` carries ``_part`` and ``_local`` (row number inside the partition, in order).
    ``runs`` has one row per (``_part``, group): ``_n`` rows, ``_first`` local number and
    ``_offset`` such that position = ``_local`` + ``_offset``; ``_total`` is the group size.
    """
    by = list(by)
    keys = [*_cols(by), *_cols(order)]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    rows = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).drop("_mid")
    checkpoint_root(spark)
    rows = rows.checkpoint(eager=True)
    counts = rows.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    runs = counts.select(
        "_part", *by, "_n", "_first",
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(whole).alias("_total"))
    return rows, runs


def with_positions(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
                   name: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group in ``order``.

    ``order`` should make rows unique within a group when positions must be reproducible; for
    quantiles, rows with equal sort keys are interchangeable.  ``by`` may be empty (whole table).
    """
    rows, runs = numbered_runs(df, by, order, partitions)
    joined = null_safe_join(rows, runs.select("_part", *by, "_offset"), ["_part", *by])
    return joined.withColumn(name, F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_part")
