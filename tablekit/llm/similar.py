"""Find near-duplicate texts: a Jaccard join on word n-grams.

Two texts are linked when their sets of word n-grams overlap enough.  The join has three steps:

1. Signatures.  Two linked sets differ in a bounded number of n-grams.  Cut the hash space into
   enough segments, and at least one of them holds the same n-grams in both.  So every link shares
   a signature (the hash of a segment's n-grams), and texts that merely share a passage hardly
   ever do.
2. Blocks.  Texts connected by equal signatures are brought together; a very large block is cut into
   slices, which are stored once, and tasks read the pairs of slices that they compare.
3. Search.  Within a block, inverted lists name the texts of each n-gram.  For each text the short
   lists are merged, which leaves few candidates; these are looked up in the long lists, and stay if
   they reach the overlap that the two sizes require (DivideSkip).

Nothing is sampled and no list is capped: every link between different texts is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, functions as F

from tablekit.llm.common import file_system, mixed, sorted_groups, stored, strings
from tablekit.llm.components import components
from tablekit.session import new_work_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(32)
_CLASS_GROWTH = 1.6
MISS = 1e-12  # chance of missing a link, in the order of that of equal hashes
_CACHE = 500_000  # word hashes that a task keeps
SLICE_GRAMS = 2_000_000  # n-grams in a slice of a very large block
PAIR_TASKS = 10_000  # tasks that share the pairs of slices


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def gram_set(text: bytes, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of ``text``, ignoring the case of A-Z.

    A text of fewer than n words has one: its whole sequence.  No words give an empty set.
    """
    words = text.lower().split()  # on bytes, both concern ASCII only
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = each[:len(each) - n + 1] + np.uint64(n)
    for i in range(1, n):
        grams = grams * _STEP + each[i:len(each) - n + 1 + i]
    return np.unique(mixed(grams))


def _missed(segments: int, union: float, percent: int) -> float:
    """Chance that two sets with just the required overlap agree in no segment that holds anything."""
    each = union / segments
    agree = np.exp(-each * (100 - percent) / 100) * (1 - np.exp(-each * percent / 100))
    return (1 - agree) ** segments


@lru_cache(maxsize=None)
def size_class(k: int, percent: int) -> tuple[int, int, int]:
    """Of size class k: its first size, its number of segments, and how many of them agree at
    least in two linked sets whose larger one is in the class.

    Large sets need fewer segments than they may have differences, because hashing spreads these:
    the chance of a miss stays under ``MISS``.
    """
    first = int(_CLASS_GROWTH ** k)
    last = max(first, int(_CLASS_GROWTH ** (k + 1)) - 1)
    differ = (100 - percent) * 2 * last // (100 + percent)
    segments, smallest = differ + 1, first * percent / 100
    while segments - differ <= 1.2 * segments * np.exp(-smallest / segments) and segments < 2 * differ + 8:
        segments += 1
    fewer = segments // 8 + 1
    while fewer < segments and max(_missed(fewer, u, percent) for u in (first, 200 * last / (100 + percent))) > MISS:
        fewer += 1
    return (first, segments, segments - differ) if fewer == segments else (first, fewer, fewer + 1)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: two different sets with 100 * overlap >= percent * union share one."""
    n, found = len(grams), []
    k = int(np.log(n + 0.5) / np.log(_CLASS_GROWTH))
    while size_class(k, percent)[0] > n:
        k -= 1
    while size_class(k + 1, percent)[0] <= n:
        k += 1
    # A set meets larger ones in the classes of their sizes.
    while size_class(k, percent)[0] * percent <= n * 100:
        _, segments, agree = size_class(k, percent)
        for seed in range(64):
            h = grams if not seed else np.sort(mixed(grams + np.uint64(seed)))
            segment = ((h >> _HIGH) * np.uint64(segments)) >> _HIGH
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            place = segment[starts] + np.uint64((k << 40) + (seed << 32))
            found.append(mixed(np.add.reduceat(h, starts) ^ mixed(place + np.uint64(1))))
            # Segments that agree may all be empty; if this set has so many, cut it another way too.
            if segments - len(starts) < agree:
                break
        k += 1
    return np.concatenate(found)


def _sketch_batches(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        sets = [gram_set(t, n, hashes) for t in strings(batch.column("text"))]
        keys = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
        sizes = np.array([len(s) for s in sets], np.int64)
        yield _rows(ids, sizes, keys[:, 0], keys[:, 1], None)
        # Equal sets share everything, so one of each is enough here.
        _, first = np.unique(keys, axis=0, return_index=True)
        first = first[sizes[first] > 0]
        if not len(first):
            continue
        marks = [signatures(sets[i], percent) for i in first]
        flat, owner = np.concatenate(marks).view(np.int64), np.repeat(ids[first], [len(m) for m in marks])
        order = np.lexsort((owner, flat))
        flat, owner = flat[order], owner[order]
        again = np.concatenate([[False], flat[1:] == flat[:-1]])
        yield _rows(owner[~again], None, flat[~again], None, None)
        # Texts that meet in this batch are linked up here; only one of them travels on.
        lead = owner[np.maximum.accumulate(np.where(again, 0, np.arange(len(flat))))]
        pairs = np.unique(np.stack([owner[again], lead[again]]), axis=1)
        yield _rows(pairs[0], None, None, None, pairs[1])


def _rows(ids, sizes, key, key2, near) -> pa.RecordBatch:
    column = lambda x: pa.nulls(len(ids), pa.int64()) if x is None else pa.array(x, pa.int64())
    return pa.RecordBatch.from_arrays([column(x) for x in (ids, sizes, key, key2, near)], names=["doc_id", "n", "key", "key2", "near"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbouring rows with equal keys in a sorted partition."""
    key, owner = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key = np.concatenate([key[-1:], batch.column("key").to_numpy()])
        owner = np.concatenate([owner[-1:], batch.column("doc_id").to_numpy()])
        same = (key[1:] == key[:-1]) & (owner[1:] != owner[:-1])
        pairs = np.unique(np.stack([owner[1:][same], owner[:-1][same]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _times(found: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``found``, all below ``many``, and how often each occurs."""
    if len(found) * 16 < many:  # few of many: sorting them is less work than a counter for each number
        return np.unique(found, return_counts=True)
    counts = np.bincount(found, minlength=many)
    some = np.flatnonzero(counts)
    return some, counts[some]


def links(sets: list[np.ndarray], percent: int, others: list[np.ndarray] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the sets linked with it: those of ``others``, or else of ``sets``.

    T-occurrence search by DivideSkip: a partner shares at least ``need`` n-grams, so if the
    longest lists are left aside, it still shows up in the others.
    """
    listed = sets if others is None else others
    sizes = np.array([len(s) for s in listed])
    many = len(listed)
    # The arrays below are as long as all listed sets together, so each goes when done with.
    grams = np.concatenate(listed)
    order = np.argsort(grams, kind="stable")  # by n-gram, then by set
    lists = np.repeat(np.arange(many, dtype=np.int32), sizes)[order]
    grams = grams[order]
    del order
    start = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[:len(grams)])
    length = np.diff(start, append=len(grams))
    grams = grams[start]
    entries = np.repeat(np.arange(len(grams)) * many, length)
    entries += lists
    for x, own in enumerate(sets):
        size = len(own)
        need = -(-percent * size // 100)
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        own = at[grams[at] == own] if len(grams) else at[:0]
        if not size or len(own) < need:
            continue
        own = own[np.argsort(length[own], kind="stable")]
        aside = min(need - 1, int(need / (0.01 * np.log2(length[own[-1]] + 1) + 1)))
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        if others is None:
            short = short[length[short] > 1]
        near, counts = _times(lists[_ranges(start[short], length[short])], many)
        kept = (counts >= need - aside) & (sizes[near] * 100 >= percent * size) & (size * 100 >= percent * sizes[near])
        if others is None:
            kept &= near != x
        near, counts = near[kept].astype(np.int64), counts[kept]
        if not len(near):
            continue
        if int(length[long].sum()) <= len(near) * len(long):
            more_near, more = _times(lists[_ranges(start[long], length[long])], many)
            at = np.minimum(np.searchsorted(more_near, near), max(len(more_near) - 1, 0))
            shared = counts + np.where(more_near[at] == near, more[at], 0) if len(more_near) else counts
        else:
            wanted = (long[:, None] * many + near[None, :]).ravel()
            at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            shared = counts + (entries[at] == wanted).reshape(len(long), -1).sum(axis=0)
        linked = near[shared * 100 >= percent * (size + sizes[near] - shared)]
        if len(linked):
            yield x, linked


def _sets(table: pa.Table, n: int, hashes: WordHashes) -> tuple[np.ndarray, list[np.ndarray]]:
    """The doc_ids of ``table`` and the n-grams of its texts."""
    parts = table.select(["text"]).to_batches(max_chunksize=1000)
    return table["doc_id"].to_numpy(), [gram_set(t, n, hashes) for part in parts for t in strings(part["text"])]


def _found(ids: np.ndarray, sets: list[np.ndarray], percent: int, more_ids: np.ndarray | None = None,
           more_sets: list[np.ndarray] | None = None) -> pa.RecordBatch:
    """Each linked text with the first text of its group and its number of links.

    Texts are compared with each other, or those of one part with those of ``more_sets`` only.
    """
    shift = 0 if more_ids is None else len(ids)
    ids = ids if more_ids is None else np.concatenate([ids, more_ids])
    root = np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    count = np.zeros(len(ids), np.int64)
    for x, linked in links(sets, percent, more_sets):
        linked = linked + shift
        count[x] += len(linked)
        if shift:  # the other side is not searched again
            count[linked] += 1
        for y in linked[linked > x].tolist():
            a, b = find(x), find(y)
            root[max(a, b)] = min(a, b)
    ends = np.array([find(i) for i in range(len(ids))], np.int64)
    some = count > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[ends[some]]), pa.array(count[some])], names=["a", "b", "n_links"])


def _search_blocks(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for table in sorted_groups(batches, "block"):
        yield _found(*_sets(table, n, hashes), percent)


def _search_slices(batches: Iterator[pa.RecordBatch], folder: str, n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the two slices that each row names, or one slice with itself."""
    hashes = WordHashes()
    store, root = file_system(folder)

    def read(component: int, part: int) -> tuple[np.ndarray, list[np.ndarray]]:
        ids, sets = [np.empty(0, np.int64)], []
        for info in store.get_file_info(pafs.FileSelector(f"{root}/component={component}/slice={part}", allow_not_found=True)):
            if info.path.endswith(".parquet"):
                with store.open_input_file(info.path) as file:
                    for batch in pq.ParquetFile(file).iter_batches(1000, columns=["doc_id", "text"]):
                        more_ids, more_sets = _sets(pa.Table.from_batches([batch]), n, hashes)
                        ids.append(more_ids)
                        sets += more_sets
        return np.concatenate(ids), sets

    for batch in batches:
        for pair in batch.to_pylist():
            low = read(pair["component"], pair["low"])
            high = read(pair["component"], pair["high"]) if pair["low"] != pair["high"] else ()
            if low[1] and (not high or high[1]):
                yield _found(*low, percent, *high)


def _large_blocks(texts: DataFrame, blocks: DataFrame, n: int, percent: int) -> DataFrame | None:
    """Links within blocks of several slices, or None if there are no such blocks.

    Every text is stored once, however many slices its block has.
    """
    pairs = blocks.where("slices > 1").withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))) \
        .select("component", "low", F.explode(F.sequence("low", F.col("slices") - 1)).alias("high"))
    many = pairs.count()
    if not many:
        return None
    folder = new_work_dir(texts.sparkSession, "block-slices")
    texts.where("slices > 1").select("doc_id", "text", "component", "slice").repartition("component", "slice") \
        .write.partitionBy("component", "slice").option("compression", "zstd").parquet(folder)
    # Pairs are small rows that stand for much work, so their number sets that of the tasks.
    return pairs.repartition(min(many, PAIR_TASKS)).mapInArrow(lambda b: _search_slices(b, folder, n, percent), "a long, b long, n_links long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked, directly or through others.

    Two texts are linked when 100 * overlap >= percent * union of their sets of word n-grams (see
    :func:`gram_set`).  Returns one row per doc_id: ``doc_id, n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id of the group) and ``n_links`` (different sets it is linked
    with, equal ones not counted).  Texts without words, and NULL texts, are linked with nothing.
    Rows without a doc_id get their own result row and are linked with nothing; of rows that
    repeat a doc_id, the largest set counts.
    """
    named = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = stored(named.mapInArrow(lambda b: _sketch_batches(b, n, percent), "doc_id long, n long, key long, key2 long, near long"), "sketches")
    sets = sketches.where("n is not null").select("doc_id", "n", "key", "key2")
    # One text stands for all with the same set.
    equal = stored(sets.where("n > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("rep"), F.max("n").alias("n"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    copies = stored(sets.join(equal.where("copies > 1").select("key", "key2", "rep"), ["key", "key2"]).where("doc_id != rep")
                    .select(F.col("doc_id").alias("a"), F.col("rep").alias("b")), "copies")
    keyed = sketches.where("n is null and near is null").select("key", "doc_id")
    met = keyed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_neighbours, "a long, b long")
    local = sketches.where("near is not null").select(F.col("doc_id").alias("a"), F.col("near").alias("b"))
    near = components(met.unionAll(local).unionAll(copies))
    # Blocks: texts that may be linked, one for each set, with their share of very large blocks.
    inside = near.unionAll(near.select("component", "component").distinct().toDF("id", "component"))
    members = stored(equal.select(F.col("rep").alias("id"), "n").join(inside, "id"), "block-members")
    blocks = members.groupBy("component").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("grams")).where("texts > 1") \
        .select("component", F.ceil(F.col("grams") / SLICE_GRAMS).alias("slices"))
    mine = F.pmod(F.xxhash64("id"), F.col("slices")).alias("slice")
    placed = stored(members.join(blocks, "component").select("id", "component", "slices", mine), "blocks")
    texts = named.join(placed, F.col("doc_id") == F.col("id"))
    ready = texts.where("slices = 1").select("doc_id", "text", F.col("component").alias("block"))
    within = ready.repartition("block").sortWithinPartitions("block").mapInArrow(lambda b: _search_blocks(b, n, percent), "a long, b long, n_links long")
    across = _large_blocks(texts, blocks, n, percent)
    found = stored(within if across is None else within.unionAll(across), "links")
    groups = components(found.select("a", "b").unionAll(copies))
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n_links").alias("n_links"))
    linked = stored(equal.join(counts, "rep").select("key", "key2", "n_links"), "link-counts")
    rows = sets.join(groups, F.col("doc_id") == F.col("id"), "left").join(linked, ["key", "key2"], "left").groupBy("doc_id").agg(
        F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "doc_id")).alias("component_id"), F.max(F.coalesce("n_links", F.lit(0))).alias("n_links"))
    unnamed = docs.where("doc_id is null").select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _sketch_batches(b, n, percent), "doc_id long, n long, key long, key2 long, near long").where("n is not null")
    return rows.unionAll(unnamed.select(F.lit(None).cast("long"), "n", F.lit(None).cast("long"), F.lit(0).cast("long")))


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest doc_id stays."""
    away = similar_groups(docs, n, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_away"))
    return docs.join(away, docs["doc_id"] == away["_away"], "left_anti")
