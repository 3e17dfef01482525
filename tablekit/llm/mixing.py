"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target size over its
actual size.  Adding these expectations up along the source, starting from a random offset, and
emitting a document once for each whole number crossed gives every document its expected copies
rounded down or up.  Documents are taken in order of size, every other one on the way up and the
rest on the way down, so the copies spread evenly over short and long documents and the words
taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.llm.common import stored, word_count
from tablekit.operators.positions import with_positions


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Target size per ``source``: (source, source_docs, source_size, target).

    The targets add up to ``share`` times all sizes.  Sources in code-point order (NULL last) take
    ``weights`` in turn; no target exceeds ``limit`` times its source's size, and what a source
    cannot take goes to the others by weight.  The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # With L as the common size per unit of weight, source s gets min(limit * size, L * weight).
    # Sources reach their limit in order of limit * size / weight, so L follows from running sums.
    full_at = F.col("source_size") * limit / F.col("weight")
    order = [full_at, F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(every) * share
             - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * limit) / F.sum("weight").over(rest)
    levels = weighted.withColumn("_full_at", full_at).withColumn("_level", level)
    # The first source that does not fill up sets the level for all that follow.
    found = F.first(F.when(F.col("_level") < F.col("_full_at"), F.col("_level")), ignorenulls=True).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("_found", found).select(
        "source", "source_docs", "source_size",
        F.when(F.col("_found").isNull() | (F.col("_full_at") <= F.col("_found")), F.col("source_size") * limit)
        .otherwise(F.col("_found") * F.col("weight")).cast("double").alias("target"))


def offset(source: Column, seed: int) -> Column:
    """A repeatable random number in [0, 1) per source."""
    return (F.pmod(F.xxhash64(source, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))).cast("double")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns one row per row of ``docs`` (columns ``doc_id``, ``text``, ``source``; others are ignored):
    ``doc_id, source, size`` (words; 0 for NULL text), ``source_size, target, copies`` and ``taken``
    = copies * size.  A NULL source is a source of its own.  Repeated rows count as documents of
    their own.  Empty documents never change the sums; a source without words has target 0 and no copies.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, limit), "mix-targets")
    # Positions are needed within each source; range partitions keep a large source spread out.
    placed = with_positions(sizes, ["source"], ["size", "doc_id"], "_pos")
    t = targets.select(F.col("source").alias("_source"), "source_docs", "source_size", "target")
    rows = placed.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    rank = F.col("_pos")
    up_and_down = F.when(rank % 2 == 0, F.shiftright(rank, 1)).otherwise(F.col("source_docs") - F.shiftright(rank + 1, 1))
    crossed = lambda n: F.floor(n * rate + offset(F.col("source"), seed))
    copies = crossed(up_and_down + 1) - crossed(up_and_down)
    return rows.withColumn("copies", copies).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as :func:`mix` says (options as there)."""
    copies = mix(docs, **options)
    # Rows that share a doc_id are told apart by their order of size.
    nth = lambda size: F.row_number().over(Window.partitionBy("doc_id").orderBy("source", size))
    left = docs.withColumn("_nth", nth(word_count(F.col("text"))))
    right = copies.select(F.col("doc_id").alias("_id"), nth(F.col("size")).alias("_n"), F.col("copies").alias("_copies")) \
        .where(F.col("_copies") > 0)
    joined = left.join(right, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_nth") == F.col("_n")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*[docs[c] for c in docs.columns])
