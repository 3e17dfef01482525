"""Joins beyond equi-joins: as-of joins, key filters, patching and cell-wise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F
from tablekit.functions.time import ntz_micros



def _micros(ts):
    return ntz_micros(ts)


def asof_within(left: DataFrame, right: DataFrame, left_key: str, left_time: str, right_key: str, right_time: str,
                tolerance_us: int, left_id: str, tiebreak: str | None = None) -> DataFrame:
    """Backward as-of join with a bounded look-back: for each left row, the right row of the same
    key with the latest time in [t - tolerance, t] (ties to the larger ``tiebreak``).

    Time is cut into buckets of ``tolerance``; a left row looks in its own and the previous
    bucket, so the equi-join key is (key, bucket) and each left row meets only the right rows of a
    two-bucket span.  The best match per left row is chosen by a grouped ``max_by`` with a partial
    step.  Returns ``left_id`` and the matched right row as struct ``_match`` (NULL when none).
    """
    lt = _micros(F.col(left_time))
    probes = left.select(left_id, F.col(left_key).alias("_k"), lt.alias("_lt"),
                         F.explode(F.array(F.floor(lt / tolerance_us), F.floor(lt / tolerance_us) - 1)).alias("_b"))
    rcols = list(right.columns)
    r = right.select(F.col(right_key).alias("_k"), _micros(F.col(right_time)).alias("_rt"),
                     F.floor(_micros(F.col(right_time)) / tolerance_us).alias("_b"), F.struct(*rcols).alias("_row"))
    j = probes.join(r, ["_k", "_b"]).where((F.col("_rt") <= F.col("_lt")) & (F.col("_rt") >= F.col("_lt") - tolerance_us))
    order = F.struct(F.col("_rt"), F.col(f"_row.{tiebreak}")) if tiebreak else F.col("_rt")
    best = j.groupBy(left_id).agg(F.max_by("_row", order).alias("_match"))
    return left.join(best, left_id, "left")


def interval_table(right: DataFrame, key: str, time: str, tiebreak: str | None = None,
                   start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Right rows as intervals [time, next time of the key): on equal times the larger
    ``tiebreak`` wins; the last interval has no end (NULL)."""
    if tiebreak:
        right = right.groupBy(key, time).agg(F.max_by(F.struct(*right.columns), F.col(tiebreak)).alias("_r")) \
            .select("_r.*")
    w = Window.partitionBy(key).orderBy(time)
    return right.withColumn(start, F.col(time)).withColumn(end, F.lead(time).over(w))


def asof_intervals(left: DataFrame, intervals: DataFrame, left_key: str, left_time: str, key: str,
                   start: str = "valid_from", end: str = "valid_to", how: str = "left") -> DataFrame:
    """Backward as-of join against a small interval table: each left row meets at most one
    interval of its key.  The interval table's size is the bound (e.g. a tariff list)."""
    cond = (left[left_key] == intervals[key]) & (left[left_time] >= intervals[start]) & \
        (intervals[end].isNull() | (left[left_time] < intervals[end]))
    return left.join(intervals, cond, how)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], negate: bool = False) -> DataFrame:
    """Rows with (or, with ``negate``, without) a matching key row."""
    return df.join(keys.select(*on).distinct(), list(on), "left_anti" if negate else "left_semi")


def combine_first(df: DataFrame, other: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Full join on ``on``; each of ``cols`` takes ``df``'s value, else ``other``'s."""
    o = other.select(*on, *[F.col(c).alias(f"_o_{c}") for c in cols])
    j = df.select(*on, *cols).join(o, list(on), "full")
    return j.select(*on, *[F.coalesce(F.col(c), F.col(f"_o_{c}")).alias(c) for c in cols])


def compare_cells(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per key and column whose value differs (NULLs compare equal to each other)."""
    o = old.select(key, F.lit(True).alias("_in_old"), *[F.col(c).alias(f"o_{c}") for c in cols])
    n = new.select(key, F.lit(True).alias("_in_new"), *[F.col(c).alias(f"n_{c}") for c in cols])
    j = o.join(n, key, "full")
    status = F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "deleted").otherwise("changed")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"o_{c}").cast("string").alias("old_value"),
                               F.col(f"n_{c}").cast("string").alias("new_value"),
                               (~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))).alias("_diff")) for c in cols])
    rows = j.select(key, status.alias("status"), F.inline(cells))
    return rows.where((F.col("status") != "changed") | F.col("_diff")).select(key, "column", "old_value", "new_value", "status")
