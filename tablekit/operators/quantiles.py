"""Quantiles per group from counts of distinct values, safe for groups larger than one task.

Rows are first counted per (group, value), with partial counts on every map task, so neither a busy
group nor a frequent value reaches the shuffle as raw rows.  The distinct values are then spread in
order over range partitions; the totals of a group's earlier partitions turn local running counts
into the ranks that each value covers, and a quantile is the value that covers its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tablekit.operators.positions import null_safe_join
from tablekit.session import checkpoint_root


def ranked_values(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values ``_v`` of each group with the 0-based ranks that they cover,
    ``_first`` to before ``_end``, and the group's size ``_total``."""
    by = list(by)
    counts = df.select(*by, F.col(col).alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(df.sparkSession)
    # Range bounds are sampled, so the partition of a value is settled once by writing it down.
    placed = counts.repartitionByRange(partitions, *by, "_v").withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part", *by).agg(F.sum("_n").alias("_rows")).select(
        "_part", *by, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*by)).alias("_total"))
    so_far = Window.partitionBy("_part", *by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = null_safe_join(placed, parts, ["_part", *by]).withColumn("_end", F.col("_before") + F.sum("_n").over(so_far))
    return ends.select(*by, "_v", (F.col("_end") - F.col("_n")).alias("_first"), "_end", "_total")


def quantiles_of_ranked(ranked: DataFrame, qs: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None,
                        count_name: str | None = "n", interpolate: bool = True) -> DataFrame:
    """Quantiles from the result of :func:`ranked_values`."""
    names = list(names or [f"q{int(round(q * 100))}" for q in qs])
    at = lambda rank: F.max(F.when((F.col("_first") <= rank) & (rank < F.col("_end")), F.col("_v")))
    found = [F.coalesce(F.max("_total"), F.lit(0)).alias("_size")]
    values = []
    for i, (q, name) in enumerate(zip(qs, names)):
        place = F.lit(float(q)) * (F.col("_total") - 1)
        found.append(at(F.floor(place)).alias(f"_low{i}"))
        value = F.col(f"_low{i}")
        if interpolate:
            found += [at(F.ceil(place)).alias(f"_high{i}"), F.max(place - F.floor(place)).alias(f"_share{i}")]
            value = value + F.col(f"_share{i}") * (F.col(f"_high{i}") - value)
        values.append(value.alias(name))
    head = [F.col("_size").alias(count_name)] if count_name else []
    return ranked.groupBy(*by).agg(*found).select(*by, *head, *values)


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, count_name: str | None = "n") -> DataFrame:
    """One row per group with non-null ``col``: the group size and one column per quantile, with
    linear interpolation between the values at ranks floor(q(n-1)) and ceil(q(n-1)).

    Without ``by`` there is always one row, of NULL quantiles where no value is."""
    return quantiles_of_ranked(ranked_values(df, col, by), qs, by, names, count_name)


def observed_quantiles(df: DataFrame, col: str, qs: Sequence[float], by: Sequence[str] = (),
                       names: Sequence[str] | None = None, count_name: str | None = "n") -> DataFrame:
    """As :func:`exact_quantiles`, without interpolation: the value at rank floor(q(n-1))."""
    return quantiles_of_ranked(ranked_values(df, col, by), qs, by, names, count_name, interpolate=False)
