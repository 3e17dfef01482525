"""Joins on time between two tables of any size: as-of joins and joins of overlapping periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.functions.time import ntz_micros
from tablekit.operators.positions import null_safe_join
from tablekit.session import checkpoint_root

_LEVEL_BITS = 2  # periods of up to 4^k microseconds belong to level k


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_time: str, right_time: str,
              direction: str = "backward", first_by: Sequence[str | Column] = (), name: str = "match") -> DataFrame:
    """``left`` with the row of ``right`` that has the same ``by`` values and the closest time, as struct ``name``.

    ``direction``: 'backward' takes the latest right row at or before the left one, 'forward' the
    earliest at or after it, 'nearest' the closer of the two (the earlier if equally close), however
    far away.  Of right rows with equal key and time, the first in order of ``first_by`` counts.
    Every left row stays exactly once; without a match, or with a NULL key or time, ``name`` is NULL.

    Both tables are cut together into ranges of (key, time), so a busy key spans many tasks.  What a
    range needs from its neighbours, the last right row before it and the first one after it, comes
    from a small table with one row per range and key.
    """
    by, spark = list(by), left.sparkSession
    present = F.col(right_time).isNotNull()
    for key in by:
        present = present & F.col(key).isNotNull()
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in first_by]) if first_by else F.struct(*right.columns)
    one = right.where(present).groupBy(*by, ntz_micros(F.col(right_time)).alias("_t")).agg(F.min_by(F.struct(*right.columns), order).alias("_right"))
    both = left.select(*by, ntz_micros(F.col(left_time)).alias("_t"), F.struct(*left.columns).alias("_left")) \
        .unionByName(one, allowMissingColumns=True).withColumn("_side", F.col("_right").isNull().cast("int"))
    checkpoint_root(spark)
    # Range bounds are sampled, so the range of a row is settled once by writing it down.
    placed = both.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *by, "_t", "_side") \
        .withColumn("_part", F.spark_partition_id()).checkpoint()
    seen = F.when(F.col("_right").isNotNull(), F.struct("_t", "_right"))
    ends = placed.where("_side = 0").groupBy("_part", *by).agg(F.max_by(seen, "_t").alias("_last"), F.min_by(seen, "_t").alias("_first"))
    parts = null_safe_join(placed.select("_part", *by).distinct(), ends, ["_part", *by], "left")
    up = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*by).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    outside = parts.select("_part", *by, F.last("_last", ignorenulls=True).over(up).alias("_before"), F.last("_first", ignorenulls=True).over(down).alias("_after"))
    within = Window.partitionBy("_part", *by)
    upto = lambda *keys: within.orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    found = placed.select("*", F.last(seen, ignorenulls=True).over(upto("_t", "_side")).alias("_earlier"),
                          F.last(seen, ignorenulls=True).over(upto(F.desc("_t"), F.desc("_side"))).alias("_later")).where("_side = 1")
    near = null_safe_join(found, outside, ["_part", *by]).select(
        "_left", "_t", F.coalesce("_earlier", "_before").alias("_earlier"), F.coalesce("_later", "_after").alias("_later"))
    earlier, later = F.col("_earlier._right"), F.col("_later._right")
    # Right rows of the same time come first in a range, so they are among the earlier ones.
    same = F.col("_earlier._t") == F.col("_t")
    gap_before, gap_after = F.col("_t") - F.col("_earlier._t"), F.col("_later._t") - F.col("_t")
    match = {"backward": earlier, "forward": F.when(same, earlier).otherwise(later),
             "nearest": F.when(later.isNull() | (gap_before <= gap_after), earlier).otherwise(later)}[direction]
    return near.select("_left.*", F.when(F.col("_t").isNotNull(), match).alias(name))


def _cells(df: DataFrame, start: str, end: str, bounds: tuple[int, int], levels: Sequence[int] | None) -> DataFrame:
    """Rows of ``df`` as ``_row`` with their limits and the cells they lie in: those of their own level,
    or of each of ``levels`` that is higher."""
    low = F.coalesce(ntz_micros(F.col(start)), F.lit(bounds[0]))
    high = F.coalesce(ntz_micros(F.col(end)), F.lit(bounds[1]))
    rows = df.select(F.struct(*df.columns).alias("_row"), low.alias("_low"), high.alias("_high")).where("_low < _high")
    own = F.ceil(F.log2(F.col("_high") - F.col("_low")) / _LEVEL_BITS).cast("int")
    level = F.explode(F.array(F.col("_own"))) if levels is None else F.explode(F.filter(F.array(*map(F.lit, levels)).cast("array<int>"), lambda k: k > F.col("_own")))
    placed = rows.withColumn("_own", own).withColumn("_level", level)
    cell = lambda t: F.call_function("shiftright", t, F.col("_level") * _LEVEL_BITS)
    return placed.withColumn("_cell", F.explode(F.sequence(cell(F.col("_low")), cell(F.col("_high") - 1))))


def overlap_join(left: DataFrame, right: DataFrame, by: Sequence[str], start: str = "valid_from", end: str = "valid_to",
                 names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Pairs of rows with equal ``by`` values whose periods [``start``, ``end``) share more than an instant.

    A NULL start means since ever, a NULL end without end; NULL keys match nothing.  Returns the two
    rows as structs, named by ``names``.

    Time is cut into cells of different sizes.  A period lies in one or two cells of its own size, and
    meets the longer periods of the other table in theirs.  So the join has equal keys only, and its
    rows are spread over keys, sizes and cells.  A pair is reported by the cell in which it begins.
    """
    by = list(by)
    ends = lambda df: df.select(F.explode(F.array(ntz_micros(F.col(start)), ntz_micros(F.col(end)))).alias("t")).agg(F.min("t").alias("low"), F.max("t").alias("high"))
    low, high = ends(left).unionAll(ends(right)).agg(F.min("low"), F.max("high")).first()
    bounds = ((low or 0) - 1, (high or 0) + 1)  # periods without an end reach just beyond all others
    own = {side: _cells(df, start, end, bounds, None) for side, df in (("left", left), ("right", right))}
    levels = {side: sorted(r[0] for r in rows.select("_level").distinct().collect()) for side, rows in own.items()}  # 32 at most

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        a = a.select(*[F.col("_row")[k].alias(k) for k in by], "_level", "_cell", F.col("_row").alias("_a"), F.col("_low").alias("_a_low"), F.col("_high").alias("_a_high"))
        b = b.select(*[F.col("_row")[k].alias(k) for k in by], "_level", "_cell", F.col("_row").alias("_b"), F.col("_low").alias("_b_low"), F.col("_high").alias("_b_high"))
        begin = F.greatest("_a_low", "_b_low")
        met = a.join(b, [*by, "_level", "_cell"]).where(
            (begin < F.least("_a_high", "_b_high")) & (F.call_function("shiftright", begin, F.col("_level") * _LEVEL_BITS) == F.col("_cell")))
        return met.select(F.col("_a").alias(names[0]), F.col("_b").alias(names[1]))

    found = pairs(own["left"], own["right"])
    if levels["left"] and levels["right"] and levels["left"][0] < levels["right"][-1]:
        found = found.unionAll(pairs(_cells(left, start, end, bounds, levels["right"]), own["right"]))
    if levels["left"] and levels["right"] and levels["right"][0] < levels["left"][-1]:
        found = found.unionAll(pairs(own["left"], _cells(right, start, end, bounds, levels["left"])))
    return found


def settled_periods(periods: DataFrame, by: Sequence[str], order: Column, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``periods`` cut up so that none of a key overlap: where several do, the one highest in ``order`` counts.

    A NULL start means since ever, a NULL end without end.  The cuts of a key are ordered in one task,
    so ``periods`` should be master data, whose number per key is small.
    """
    by = list(by)
    cuts = periods.select(*by, F.col(start).alias("_cut")).unionAll(periods.where(F.col(end).isNotNull()).select(*by, end)).distinct()
    stretches = cuts.select(*by, F.col("_cut").alias(start), F.lead("_cut").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_cut"))).alias(end))
    ranked = periods.withColumn("_order", order)
    best = overlap_join(stretches, ranked, by, start, end, ("_stretch", "_period")).groupBy("_stretch").agg(F.max_by("_period", "_period._order").alias("_period"))
    return best.select(*[F.col("_stretch" if c in (start, end) else "_period")[c].alias(c) for c in periods.columns])
