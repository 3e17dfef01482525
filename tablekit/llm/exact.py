"""Exact de-duplication of new batches against immutable snapshots.

A snapshot holds the digest of every distinct text loaded before, in buckets, with one binary-fuse
filter per bucket.  The digests of a new batch are grouped among themselves, then screened by the
filters: most new texts are ruled out without touching the snapshot, and only the rest is joined
with the exact buckets, where all 32 bytes of the digests are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tablekit.llm.common import sorted_groups, stored, strings
from tablekit.llm.fuse import build_filter, might_contain

BUCKET_KEYS = 1_000_000  # distinct digests per filter, about 1.1 MB each


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = strings(pc.ascii_lower(batch.column("text")))
        digests = [hashlib.sha256(t).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each whole text with A-Z in lower case; NULL counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(_digest_batches, "doc_id long, digest binary")


@dataclass
class Snapshot:
    """Distinct texts of earlier loads: ``entries`` (bucket, key, digest, keep_id), ``filters`` (bucket, filter)."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def _key() -> Column:
    return F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")  # the first 60 bits


def _filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "bucket"):
        made = build_filter(table["key"].to_numpy())
        yield pa.RecordBatch.from_arrays([table["bucket"].combine_chunks()[:1], pa.array([made], pa.binary())], names=["bucket", "filter"])


def snapshot(texts: DataFrame) -> Snapshot:
    """Freeze ``texts`` (digest, keep_id; one row per digest) with its filters."""
    buckets = texts.count() // BUCKET_KEYS + 1
    keyed = texts.withColumn("key", _key()).select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key", "digest", "keep_id")
    entries = stored(keyed.repartition("bucket").sortWithinPartitions("bucket"), "snapshot")
    filters = entries.select("bucket", "key").repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_filter_batches, "bucket long, filter binary")
    return Snapshot(entries, stored(filters, "snapshot-filters"), buckets)


def _screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by bucket, its filter first; passes the digests that the filter can't rule out."""
    bucket, held = None, None
    for batch in batches:
        buckets, filters = batch.column("bucket").to_numpy(), batch.column("filter")
        cuts = sorted({0, len(buckets), *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(),
                       *(np.flatnonzero(filters.is_valid().to_numpy(zero_copy_only=False)) + 1).tolist()})
        for a, b in zip(cuts, cuts[1:]):
            if filters[a].is_valid:
                bucket, held = buckets[a], filters[a].as_py()
            elif held is not None and bucket == buckets[a]:
                part = batch.slice(a, b - a)
                kept = part.filter(pa.array(might_contain(held, part.column("key").to_numpy())))
                yield kept.select(["digest"])


def screen(groups: DataFrame, known: Snapshot) -> DataFrame:
    """Digests of ``groups`` that may be in the snapshot: all that are, and 1 in 256 of the others."""
    none = F.lit(None)
    keys = groups.withColumn("key", _key()).select(
        F.pmod("key", F.lit(known.buckets)).alias("bucket"), none.cast("binary").alias("filter"), "key", "digest")
    filters = known.filters.select("bucket", "filter", none.cast("long").alias("key"), none.cast("binary").alias("digest"))
    together = keys.unionAll(filters).repartition("bucket").sortWithinPartitions("bucket", F.col("filter").isNull())
    return together.mapInArrow(_screen_batches, "digest binary")


def group_batch(batch: DataFrame, earlier: list[Snapshot]) -> tuple[DataFrame, DataFrame]:
    """Group a batch of (doc_id, digest) rows and look each distinct text up in earlier snapshots.

    Returns (new, known), both (digest, keep_id, n): for new texts the batch's largest doc_id, for
    known ones the keep_id of the snapshot; n counts the batch's rows.
    """
    groups = stored(batch.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n")), "batch-groups")
    found = None
    for known in earlier:
        maybe = screen(groups, known)
        hits = maybe.join(known.entries.select("digest", "keep_id"), "digest")
        found = hits if found is None else found.unionAll(hits)
    if found is None:
        return groups, groups.limit(0)
    found = stored(found, "batch-known")
    return groups.join(found, "digest", "left_anti"), groups.drop("keep_id").join(found, "digest").select("digest", "keep_id", "n")


def exact_groups(docs: DataFrame, loads: int = 2) -> DataFrame:
    """Group equal texts over all of ``docs`` (doc_id, text); of each group the largest doc_id stays.

    The table is loaded in ``loads`` batches, largest doc_ids first, each against the snapshots of
    those before it.  Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  A NULL text equals an empty one.  NULL doc_ids come last and stay only where a
    group has no other; rows that repeat the doc_id that stays are all marked kept.
    """
    rows = stored(digests(docs), "digests")
    cuts = rows.select(F.percentile_approx("doc_id", [i / loads for i in range(1, loads)], 1000)).first()[0] if loads > 1 else []
    load = F.size(F.filter(F.array(*map(F.lit, cuts or [])).cast("array<bigint>"), lambda cut: F.coalesce(F.col("doc_id") < cut, F.lit(True))))
    earlier: list[Snapshot] = []
    counted = None
    for i in range(loads):
        new, known = group_batch(rows.where(load == i), earlier)
        part = new.unionAll(known)
        counted = part if counted is None else counted.unionAll(part)
        if i + 1 < loads:
            earlier.append(snapshot(new.select("digest", "keep_id")))
    groups = stored(counted.groupBy("digest").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")), "text-groups")
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text (options as in :func:`exact_groups`)."""
    kept = exact_groups(docs, **options).where("kept").select(
        F.col("doc_id").alias("_keep_id"), F.unhex("text_sha256").alias("_keep_digest")).distinct()

    def with_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for made in _digest_batches([batch]):
                yield batch.append_column("_text_digest", made.column("digest"))

    marked = docs.mapInArrow(with_digest, T.StructType([*docs.schema.fields, T.StructField("_text_digest", T.BinaryType())]))
    same = marked["doc_id"].eqNullSafe(kept["_keep_id"]) & (marked["_text_digest"] == kept["_keep_digest"])
    return marked.join(kept, same).dropDuplicates(["doc_id", "_text_digest"]).select(*docs.columns)
