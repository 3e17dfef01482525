"""Cleaning operators with explicit missing-value semantics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.operators.positions import null_safe_join
from tablekit.operators.quantiles import exact_quantiles


def clip(col: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound values to [lo, hi]; NULL stays NULL (unlike ``greatest``/``least``, which skip it)."""
    out = col
    if lo is not None:
        out = F.when(out < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(float(hi))).otherwise(out)
    return out


def mask(col: Column, cond: Column, other=None) -> Column:
    """``col`` where ``cond`` is false, ``other`` (NULL by default) where it holds."""
    return F.when(cond, F.lit(other)).otherwise(col)


def recode(col: Column, mapping: Mapping, keep_unmapped: bool = True) -> Column:
    """Values mapped through a small dictionary; unmapped values kept or made NULL."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(m, col)
    return F.coalesce(mapped, col) if keep_unmapped else mapped


def fill_missing(df: DataFrame, col: str, by: Sequence[str] = (), stat: str = "median", value=None,
                 name: str | None = None, flag: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with a constant or the group's mean or exact median (joined back)."""
    name = name or col
    if value is not None:
        fill = F.lit(value)
        out = df
    else:
        if stat == "median":
            stats = exact_quantiles(df, col, [0.5], by, ["_fill"], count_name=None)
        else:
            stats = df.groupBy(*by).agg(F.avg(col).alias("_fill"))
        out = null_safe_join(df, stats, list(by), "left") if by else df.crossJoin(stats)
        fill = F.col("_fill")
    res = out.withColumn(name, F.coalesce(F.col(col), fill))
    if flag:
        res = res.withColumn(flag, F.col(col).isNull() & fill.isNotNull())
    return res.drop("_fill")


def deduplicate(df: DataFrame, subset: Sequence[str], order: Sequence[Column | str], keep: str = "first") -> DataFrame:
    """One row per ``subset`` key: the first or last in ``order``.  NULL keys are equal.

    A rank filter over the key window lets Spark keep one row per key on every map task before
    the shuffle, so heavily repeated keys are reduced early.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if keep == "last":
        cols = [c.desc() for c in cols]
    w = Window.partitionBy(*subset).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Repeatable sample independent of partitioning: keep rows whose md5('<seed>:<key>') first
    16 hex digits, read as an unsigned 64-bit number, fall below fraction * 2^64."""
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 16)
    as_decimal = F.conv(h, 16, 10).cast("decimal(20,0)")
    limit = F.lit(str(math.ceil(Fraction(str(fraction)) * (1 << 64)))).cast("decimal(20,0)")
    return df.where(as_decimal < limit)


def sample_n(df: DataFrame, n: int, key: str, seed: str | int, by: Sequence[str] = (), name: str = "draw_no") -> DataFrame:
    """``n`` rows of every group (all, if it has fewer), numbered from 1 in ``name``.

    The draw depends on ``key`` and ``seed`` only: the rows whose md5('<seed>:<key>') starts with the
    lowest 16 hex digits are drawn, then those with the lower ``key``.  A new row displaces one at most.
    """
    number = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 16)  # hex digits sort like their numbers
    order = Window.partitionBy(*by).orderBy(number, key)
    return df.withColumn(name, F.row_number().over(order)).where(F.col(name) <= n)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any",
                 thresh: int | None = None) -> DataFrame:
    """Rows with enough present values (NaN counts as missing in floating columns)."""
    return df.dropna(how=how, thresh=thresh, subset=list(subset) if subset else None)
