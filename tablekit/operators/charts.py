"""Chart data: reduce a large table to the few rows a chart needs.

Every operator aggregates in parallel (with partial aggregation) before anything small is
combined; range statistics come from a one-row aggregate joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tablekit.functions.time import ntz_micros
from tablekit.operators.positions import null_safe_join
from tablekit.operators.quantiles import quantiles_of_ranked, ranked_values


def _bin_of(v, lo, hi, bins: int):
    raw = F.floor((v - lo) * F.lit(float(bins)) / (hi - lo)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def _bounds(df: DataFrame, col: str, lo_name: str, hi_name: str) -> DataFrame:
    """One-row table of the range of ``col``; equal ends are widened by 0.5 each way."""
    r = df.agg(F.min(col).alias("_mn"), F.max(col).alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    return r.select(F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias(lo_name),
                    F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias(hi_name))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins between the smallest and largest value (last bin closed), empty bins
    included: bin, left, right, count, density and cumulative share."""
    spark = df.sparkSession
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    b = _bounds(values, "_v", "_lo", "_hi")
    counts = values.crossJoin(b).groupBy(_bin_of(F.col("_v"), F.col("_lo"), F.col("_hi"), bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(b)
    total = counts.agg(F.sum("count").alias("_total"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    j = grid.join(counts, "bin", "left").crossJoin(total).withColumn("count", F.coalesce("count", F.lit(0)))
    running = F.sum("count").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    return j.select("bin", (F.col("_lo") + F.col("bin") * width).alias("left"),
                    (F.col("_lo") + (F.col("bin") + 1) * width).alias("right"), "count",
                    (F.col("count") / (F.col("_total") * width)).alias("density"),
                    (running / F.col("_total")).alias("cum_share"))


def scatter_grid(df: DataFrame, x: str, y: str, nx: int = 40, ny: int = 40) -> DataFrame:
    """Count and mean of ``y`` per cell of an nx-by-ny grid over the data's range (non-empty cells)."""
    pairs = df.select(F.col(x).alias("_x"), F.col(y).alias("_y")).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    b = _bounds(pairs, "_x", "_xlo", "_xhi").crossJoin(_bounds(pairs, "_y", "_ylo", "_yhi"))
    cells = pairs.crossJoin(b).select(
        _bin_of(F.col("_x"), F.col("_xlo"), F.col("_xhi"), nx).alias("ix"),
        _bin_of(F.col("_y"), F.col("_ylo"), F.col("_yhi"), ny).alias("iy"), "_y")
    return cells.groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_y"))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Quartiles (exact, linear), IQR, whiskers at the farthest values within whis x IQR of the
    box, outlier count and n per group."""
    by = list(by)
    values = ranked_values(df, col, by)
    q = quantiles_of_ranked(values, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = null_safe_join(values, q.select(*by, "q1", "q3", "iqr"), by)
    lo, hi = F.col("q1") - whis * F.col("iqr"), F.col("q3") + whis * F.col("iqr")
    inside = (F.col("_v") >= lo) & (F.col("_v") <= hi)
    w = j.groupBy(*by).agg(F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
                           F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
                           F.coalesce(F.sum(F.when(~inside, F.col("_end") - F.col("_first"))), F.lit(0)).alias("n_outliers"))
    out = null_safe_join(q, w, by)
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "n_outliers")


def kernel_density(df: DataFrame, col: str, grid: Sequence[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density on a fixed grid: (1/(n h)) * sum phi((x - v) / h).

    Values are first counted per distinct value, so the grid is evaluated once per distinct value
    (bounded by the measurement precision) rather than once per row.
    """
    values = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    pts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(x)).alias("x")) for i, x in enumerate(grid)])
    h = float(bandwidth)
    z = (F.col("_g.x") - F.col("_v")) / h
    phi = F.exp(-0.5 * z * z) / F.lit((2 * 3.141592653589793) ** 0.5)
    contrib = counts.select("_c", "_v", F.explode(pts).alias("_g")).groupBy(F.col("_g.i").alias("i"), F.col("_g.x").alias("x")) \
        .agg(F.sum(F.col("_c") * phi).alias("_s"))
    n = counts.agg(F.sum("_c").alias("_n"))
    return contrib.crossJoin(n).select(F.col("i").cast("int"), "x", (F.col("_s") / (F.col("_n") * h)).alias("density"))


def category_shares(totals: DataFrame, label: str, value: str, top: int = 8, other: str = "other") -> DataFrame:
    """Top ``top`` labels by value (ties by label) plus an 'other' slice: pos, label, value,
    share of the total and stack offset.  ``totals`` has one row per label."""
    w = Window.orderBy(F.col(value).desc(), F.col(label).asc())
    ranked = totals.withColumn("_r", F.row_number().over(w))
    named = ranked.where(F.col("_r") <= top).select(F.col(label).alias("label"), F.col(value).alias("_val"),
                                                    F.col("_r").alias("_order"))
    rest = ranked.where(F.col("_r") > top).agg(F.sum(value).alias("_val"), F.count(F.lit(1)).alias("_k")) \
        .where(F.col("_k") > 0).select(F.lit(other).alias("label"), "_val", F.lit(top + 1).alias("_order"))
    rows = named.unionByName(rest)
    ow = Window.orderBy("_order")
    total = F.sum("_val").over(Window.partitionBy(F.lit(1)))
    return rows.select((F.row_number().over(ow) - 1).cast("int").alias("pos"), "label", F.col("_val").alias(value),
                       (F.col("_val") / total).alias("share"),
                       F.coalesce(F.sum("_val").over(ow.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
                       .alias("offset"))


def downsample_line(series: DataFrame, x: str, y: str, width: int = 1000, by: Sequence[str] = ()) -> DataFrame:
    """M4 down-sampling: per pixel column the first, last, lowest and highest point (lowest and
    highest ties to the earliest x); one row per kept distinct x.  ``x`` is a timestamp."""
    by = list(by)
    t = ntz_micros(F.col(x))
    s = series.where(F.col(y).isNotNull()).withColumn("_t", t)
    span = s.groupBy(*by).agg(F.min("_t").alias("_t0"), F.max("_t").alias("_t1"))
    j = null_safe_join(s, span, by)
    col = F.when(F.col("_t1") == F.col("_t0"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("_t") - F.col("_t0")) * F.lit(float(width)) / (F.col("_t1") - F.col("_t0"))).cast("int"),
                F.lit(width - 1)))
    j = j.withColumn("col", col)
    pt = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    picks = j.groupBy(*by, "col").agg(
        F.min_by(pt, F.col("_t")).alias("p1"), F.max_by(pt, F.col("_t")).alias("p2"),
        F.min_by(pt, F.struct(F.col(y), F.col("_t"))).alias("p3"),
        F.max_by(pt, F.struct(F.col(y), -F.col("_t"))).alias("p4"))
    kept = picks.select(*by, "col", F.explode(F.array("p1", "p2", "p3", "p4")).alias("_p")).select(
        *by, "col", F.col("_p.x").alias(x), F.col("_p.y").alias(y)).distinct()
    return kept
