"""The rows nearest to each row in one number, within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tablekit.operators.positions import null_safe_join, with_positions


def nearest_rows(df: DataFrame, key: str, value: str, k: int, by: Sequence[str] = (), take: Sequence[str] = (),
                 name: str = "nearest", chunk_rows: int = 100_000) -> DataFrame:
    """Add ``name``: the ``k`` other rows of the group (all, if fewer) whose ``value`` differs least.

    Each is a struct of ``distance``, ``key`` and the columns ``take``, nearest first, ties by smaller
    ``key``, which must be unique.  Rows without a value have no neighbours and are none.

    Rows with equal values share their candidates: only the k + 1 smallest keys of each value can be
    among anyone's nearest, and they lie at most k distinct values away.  So windows run over distinct values,
    in chunks that overlap by k, and neither a large group nor a frequent value meets in one task.
    """
    by = list(by)
    members = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"), F.struct(F.col(key).alias("key"), *take).alias("_m"))
    first = members.withColumn("_n", F.row_number().over(Window.partitionBy(*by, "_v").orderBy("_m.key"))).where(F.col("_n") <= k + 1)
    values = with_positions(first.groupBy(*by, "_v").agg(F.collect_list("_m").alias("_ms")), by, ["_v"])

    chunk = lambda pos: F.floor(pos / F.lit(chunk_rows)).cast("long")
    spread = values.withColumn("_chunk", F.explode(F.sequence(chunk(F.greatest(F.col("_pos") - k, F.lit(0))), chunk(F.col("_pos") + k))))
    around = Window.partitionBy(*by, "_chunk").orderBy("_pos").rowsBetween(-k, k)
    framed = spread.withColumn("_near", F.collect_list(F.struct("_v", "_ms")).over(around)).where(F.col("_chunk") == chunk(F.col("_pos")))
    candidates = F.flatten(F.transform("_near", lambda other: F.transform(other["_ms"], lambda m: F.struct(
        F.abs(other["_v"] - F.col("_v")).alias("distance"), m["key"].alias(key), *[m[c].alias(c) for c in take]))))
    shared = framed.select(*by, F.col("_v").alias("_value"), F.slice(F.array_sort(candidates), 1, k + 1).alias("_all"))

    rows = null_safe_join(df.withColumn("_value", F.col(value)), shared, [*by, "_value"], "left")
    others = F.slice(F.filter("_all", lambda m: m[key] != F.col(key)), 1, k)
    return rows.withColumn(name, F.coalesce(others, F.slice("_all", 1, 0), F.array().cast(shared.schema["_all"].dataType))).drop("_value", "_all")
