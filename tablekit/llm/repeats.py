"""Remove long passages that repeat anywhere in a corpus.

A byte goes if some string of ``length`` bytes that covers it also starts at another place, in the
same text or another.  Ordering every suffix of a corpus costs too much, so the index is sparse: of
all half-length strings inside a window of ``length`` bytes, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so about
one suffix in a hundred is kept, ordered by the hash of its first bytes.

The index is a family of levels.  A new batch gets a sorted level of its own, is merge-scanned
against the existing ones for anchors that repeat, and levels of equal size are merged, so each
suffix is rewritten a logarithmic number of times.  Around repeated anchors the windows themselves
are then compared, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, functions as F

from tablekit.llm.common import mixed, sorted_groups, stored, strings

_BASE = 0x5851F42D4C957F2D
_PART_BITS = 19
_PART = 1 << _PART_BITS  # window starts handled at a time


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of the base and of its inverse modulo 2^64."""
    n = 2 * _PART

    def powers(base: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return mixed(np.arange(1, 257)), powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """Hashes of any substring of a text of up to 2^20 bytes."""

    def __init__(self, text: np.ndarray):
        values, up, self._down = _tables()
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * up[:len(text)], out=self._sums[1:])

    def all(self, length: int) -> np.ndarray:
        """Hash of the substring of ``length`` bytes at every start."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])

    def some(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n - width + 1], upto[width - 1:n])


def anchors(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of ``text`` with the windows they stand for: arrays (key, context, start, windows).

    ``context`` hashes everything that the ``windows`` windows from ``start`` on cover.
    """
    data, half = np.frombuffer(text, np.uint8), length // 2
    for begin in range(0, len(data) - length + 1, _PART):
        hashes = Hashes(data[begin:begin + _PART + length - 1])
        each = hashes.all(half)
        # The place in the low bits makes the first of equal strings the smallest.
        low = np.uint64((1 << (_PART_BITS + 1)) - 1)
        least = _smallest((each & ~low) | np.arange(len(each), dtype=np.uint64), length - half + 1)
        at = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        count = np.diff(np.append(first, len(at)))
        yield each[at[first]], hashes.some(first, first + count + length - 1), first + begin, count


def _anchor_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), strings(batch.column("text"))):
            for key, context, start, count in anchors(text, length):
                for column, part in zip(found, (key.view(np.int64), context.view(np.int64), np.full(len(key), doc_id), start, count)):
                    column.append(part)
        if found[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in found],
                                             names=["key", "context", "doc_id", "start", "windows"])


@dataclass
class SuffixLevels:
    """Anchors of all batches so far, as tables (key, n) sorted by key, largest first.

    A level of size s stands for s batches.  ``repeated`` lists tables of keys found twice.
    """

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)
    repeated: list[DataFrame] = field(default_factory=list)

    def add(self, keys: DataFrame) -> None:
        """Add the anchors of a batch (column key) and note those that now occur twice."""
        new = _level(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")))
        self.repeated.append(new.where("n > 1").select("key"))
        for _, level in self.levels:
            self.repeated.append(new.join(level, "key", "left_semi").select("key"))
        self.levels.append((1, new))
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, _level(a.unionAll(b).groupBy("key").agg(F.sum("n").alias("n")))))

    def repeated_keys(self) -> DataFrame:
        every = self.repeated[0]
        for more in self.repeated[1:]:
            every = every.unionAll(more)
        return every.distinct()


def _level(keys: DataFrame) -> DataFrame:
    return stored(keys.sortWithinPartitions("key"), "suffix-level")


def _packed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as zstd frames: they move twice, and take a third less room than in a plain shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = pa.array(map(pack, strings(batch.column("text"))), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("doc_id"), packed], names=["id", "doc_id", "text"])


def _unpacked(column: pa.ChunkedArray) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(x) for x in column.to_pylist()]


def _windows(hashes, ids, starts) -> pa.RecordBatch:
    column = lambda x, n: pa.nulls(n, pa.int64()) if x is None else pa.array(x, pa.int64())
    return pa.RecordBatch.from_arrays([column(x, len(starts)) for x in (hashes, ids, starts)], names=["hash", "id", "start"])


def _window_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows to compare: (hash, id, start); ``start`` is -1 where a window only serves others.

    Windows that turn out equal here are settled and go on without a hash, and one goes on for all,
    so a very frequent window gives few rows.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def compared() -> Iterator[pa.RecordBatch]:
        hashes, ids, starts = (np.concatenate(c) for c in zip(*held))
        _, first, group, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        yield _windows(hashes[first], ids[first], np.where(times > 1, -1, starts[first]))
        settled = (times[group] > 1) & (starts >= 0)
        yield _windows(None, ids[settled], starts[settled])
        held.clear()

    for table in sorted_groups(batches, "id"):
        texts, probes = table["text"].drop_null(), table.filter(pc.is_valid(table["start"]))
        if not len(texts):
            continue
        data, doc = np.frombuffer(_unpacked(texts)[0], np.uint8), table["id"][0].as_py()
        for start, count, known in zip(*(probes[c].to_pylist() for c in ("start", "windows", "known"))):
            found = Hashes(data[start:start + count + length - 1]).all(length).view(np.int64)
            held.append((found, np.full(count, doc), np.full(count, -1) if known else np.arange(start, start + count)))
        if sum(len(h[0]) for h in held) > 1_000_000:
            yield from compared()
    if held:
        yield from compared()


def _equal_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, start) of settled windows and of those that share their hash; sorted by hash."""
    last = None
    for batch in batches:
        hashes = batch.column("hash")
        plain = hashes.is_null().to_numpy(zero_copy_only=False)
        rows = np.stack([hashes.fill_null(0).to_numpy(), batch.column("id").to_numpy(), batch.column("start").to_numpy()])
        done, rows = rows[:, plain], rows[:, ~plain]
        if last is not None:
            rows = np.concatenate([last, rows], axis=1)
        same = np.flatnonzero(rows[0, 1:] == rows[0, :-1])
        found = np.concatenate([done, rows[:, np.union1d(same, same + 1)]], axis=1)
        found = found[:, found[2] >= 0]
        last = rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(found[1]), pa.array(found[2])], names=["id", "start"])


def _covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of byte ranges, as ranges that neither overlap nor touch."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, "id"):
        spans = table.filter(pc.is_valid(table["start"]))
        texts = table.filter(pc.is_valid(table["text"]))
        starts, ends = np.empty(0, np.int64), np.empty(0, np.int64)
        if len(spans):
            starts = spans["start"].to_numpy()
            starts, ends = _covered(starts, starts + spans["windows"].to_numpy() + length - 1)
        rows = []
        for doc_id, text in zip(texts["doc_id"].to_pylist(), _unpacked(texts["text"])):
            kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]))
            rows.append((doc_id, len(text), len(text) - len(kept), len(starts), kept))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 400, loads: int = 2) -> DataFrame:
    """Cut every byte of ``docs`` (doc_id, text) that repeats as part of ``length`` or more bytes.

    The texts enter the index in ``loads`` batches.  Returns one row per row of ``docs``: ``doc_id,
    n_bytes, n_removed, n_spans`` (maximal removed runs) and ``kept``, the remaining UTF-8 bytes,
    which may end inside a character.  A NULL text counts as empty.  Rows that repeat a doc_id must
    repeat its text; like rows without a doc_id they count as texts of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("id"))
    long = texts.where(F.octet_length("text") >= length)
    family, entries = SuffixLevels(), None
    for i in range(loads):
        batch = long.where(F.pmod(F.xxhash64("id"), F.lit(loads)) == i).select(F.col("id").alias("doc_id"), "text")
        found = stored(batch.mapInArrow(lambda b: _anchor_batches(b, length), "key long, context long, doc_id long, start long, windows long"), "anchors")
        family.add(found.select("key"))
        entries = found if entries is None else entries.unionAll(found)
    repeated = stored(family.repeated_keys(), "repeated-keys")
    members = stored(entries.join(repeated, "key").withColumnRenamed("doc_id", "id"), "repeated-anchors")
    contexts = stored(members.groupBy("key", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "windows")).alias("one")), "contexts")
    # Where the whole surroundings repeat, all windows do.
    whole = members.join(contexts.where("n > 1").select("key", "context"), ["key", "context"]).select("id", "start", "windows")
    # Anchors that occur in different surroundings need a look at each window.
    several = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1").select("key")
    probes = stored(contexts.join(several, "key").select("one.*", (F.col("n") > 1).alias("known")), "probes")
    none = lambda kind: F.lit(None).cast(kind)
    packed = lambda rows: rows.select("id", "doc_id", "text").mapInArrow(_packed_batches, "id long, doc_id long, text binary")
    looked = packed(long).select("id", "text", none("long").alias("start"), none("long").alias("windows"), none("boolean").alias("known")) \
        .unionAll(probes.select("id", none("binary"), "start", "windows", "known"))
    windows = looked.repartition("id").sortWithinPartitions("id").mapInArrow(lambda b: _window_batches(b, length), "hash long, id long, start long")
    equal = windows.repartition(F.coalesce("hash", "id")).sortWithinPartitions("hash").mapInArrow(_equal_windows, "id long, start long")
    spans = whole.unionAll(equal.select("id", "start", F.lit(1).cast("long")))
    ready = packed(texts).select("id", "doc_id", "text", none("long").alias("start"), none("long").alias("windows")) \
        .unionAll(spans.select("id", none("long"), none("binary"), "start", "windows"))
    return ready.repartition("id").sortWithinPartitions("id").mapInArrow(
        lambda b: _cut_batches(b, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
