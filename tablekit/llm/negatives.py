"""Mine hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are inner products of integer vectors, so they are exact.  To score few pairs, each vector is cut
into segments, of which the mean and the deviation are stored.  On a segment, the product of the means
plus or minus the product of the deviations bounds the inner product.  A few long segments rule out
most pairs, more and shorter ones most of the rest, and what is left is scored.

Every task holds a slice of the vectors and streams all anchors past it from the shared folder, in
blocks; only the best few of each anchor leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.functions.numbers import floor_div
from tablekit.llm.common import file_system, stored
from tablekit.session import new_work_dir

SEGMENTS = (4, 16)  # per vector, coarse to fine
LARGEST = 1 << 24  # components from here on could make a score overflow 64 bits
_MOST = (1 << 63) - 1
SLICE = 1 << 16  # vectors that a task holds
BLOCK = 1 << 11  # vectors that meet an anchor block at once
ANCHORS = 1 << 10
PAIRS = 1 << 17  # pairs that are refined at once


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean (times the root of the length) of each segment of each row, then the deviations."""
    cuts = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    x = vectors.astype(np.float64)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / np.sqrt(np.diff(cuts))
    deviation = np.sqrt(np.maximum(np.add.reduceat(x * x, cuts[:-1], axis=1) - mean * mean, 0))
    return np.hstack([mean, deviation])


def _summarised(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        given = batch.column("embedding")
        lengths = np.diff(given.offsets.to_numpy())
        vectors = np.zeros((batch.num_rows, size), np.int32)
        vectors[np.arange(size) < lengths[:, None]] = np.floor(given.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        levels = np.hstack([summary(vectors, n) for n in SEGMENTS]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([v.tobytes() for v in vectors], pa.binary()),
                                          pa.array([v.tobytes() for v in levels], pa.binary())], names=["vec_id", "label", "vector", "summary"])


class Vectors:
    """Columns (vec_id, label, vector, summary) as arrays."""

    def __init__(self, rows: pa.Table, size: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.int32).reshape(-1, size)
        flat = np.frombuffer(b"".join(rows["summary"].to_pylist()), np.float32).reshape(len(self.ids), -1)
        widths = np.cumsum([2 * min(n, size) for n in SEGMENTS])
        self.levels = np.hsplit(flat, widths[:-1])
        # Bounds come from 32-bit numbers; the margin covers what these round away.
        self.norms = np.linalg.norm(flat[:, :widths[0]], axis=1) * 3e-3


class Best:
    """The ``k`` best rows found so far for each anchor's targets, which are ranges of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int):
        self.low, self.high, self.k = low, high, k
        self.owner = self.score = self.ids = np.empty(0, np.int64)
        self.least = low.astype(np.float64)  # a further row must reach this to count

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        inside, target = np.nonzero((score[:, None] >= self.low[anchor]) & (score[:, None] <= self.high[anchor]))
        owner = np.concatenate([self.owner, anchor[inside] * self.low.shape[1] + target])
        score, ids = np.concatenate([self.score, score[inside]]), np.concatenate([self.ids, ids[inside]])
        order = np.lexsort((ids, -score, owner))
        owner = owner[order]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])[:len(owner)])
        rank = np.arange(len(owner)) - np.repeat(first, np.diff([*first, len(owner)]))
        kept = rank < self.k
        self.owner, self.score, self.ids = owner[kept], score[order][kept], ids[order][kept]
        full = rank[kept] == self.k - 1
        np.maximum.at(self.least.ravel(), self.owner[full], self.score[full])


def search(anchors: Vectors, rows: Vectors, best: Best, same_label: bool) -> None:
    """Add to ``best`` what ``rows`` hold for ``anchors``, of the same or of other labels."""
    width = anchors.levels[0].shape[1] // 2
    highest = best.high.max(axis=1).astype(np.float64)
    # The first blocks are small: what they find rules out most of the others.
    cuts = [0, BLOCK // 32, BLOCK // 4, *range(BLOCK, len(rows.ids) + BLOCK, BLOCK)]
    for a, b in zip(cuts, cuts[1:]):
        least = best.least.min(axis=1)
        margin = np.outer(anchors.norms, rows.norms[a:b])
        means = anchors.levels[0][:, :width] @ rows.levels[0][a:b, :width].T
        spread = anchors.levels[0][:, width:] @ rows.levels[0][a:b, width:].T + margin
        wanted = (anchors.labels[:, None] == rows.labels[a:b]) == same_label
        wanted &= (anchors.ids[:, None] != rows.ids[a:b]) & (means + spread >= least[:, None]) & (means - spread <= highest[:, None])
        left, right = np.nonzero(wanted)
        for i in range(0, len(left), PAIRS):
            x, y = left[i:i + PAIRS], right[i:i + PAIRS] + a
            both = anchors.levels[1][x] * rows.levels[1][y]
            half = both.shape[1] // 2
            means, spread = both[:, :half].sum(axis=1), both[:, half:].sum(axis=1) + anchors.norms[x] * rows.norms[y]
            near = (means + spread >= best.least.min(axis=1)[x]) & (means - spread <= highest[x])
            x, y = x[near], y[near]
            best.add(x, np.einsum("ij,ij->i", anchors.vectors[x], rows.vectors[y], dtype=np.int64, casting="safe"), rows.ids[y])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SLICE:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def best_matches(rows: DataFrame, anchors: DataFrame, size: int, k: int, same_label: bool) -> DataFrame:
    """For each anchor and target (a range of scores), the ``k`` best ``rows`` of the same or of another label.

    ``anchors`` has the columns of ``rows`` and ``targets``, an array of (target, low, high).  Returns
    (anchor_id, target, rank, vec_id, score); higher scores come first, then smaller ids.
    """
    folder = new_work_dir(rows.sparkSession, "anchors")
    anchors.write.parquet(folder)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        files = [f.path for f in store.get_file_info(pafs.FileSelector(root)) if f.path.endswith(".parquet")]
        for part in _slices(batches):
            held = Vectors(part, size)
            for path in files:
                with store.open_input_file(path) as file:
                    for block in pq.ParquetFile(file).iter_batches(ANCHORS):
                        block = pa.Table.from_batches([block])
                        targets = block["targets"].to_pylist()
                        each = max(map(len, targets))
                        low, high = np.full((len(targets), each), _MOST), np.full((len(targets), each), -_MOST)
                        names = np.zeros((len(targets), each), np.int64)
                        for i, found in enumerate(targets):
                            for j, t in enumerate(found):
                                names[i, j], low[i, j], high[i, j] = t["target"], t["low"], t["high"]
                        some, best = Vectors(block, size), Best(low, high, k)
                        search(some, held, best, same_label)
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (some.ids[best.owner // each], names.ravel()[best.owner], best.ids, best.score)],
                                                         names=["anchor_id", "target", "vec_id", "score"])

    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(scan, "anchor_id long, target long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that ``anchor`` selects.

    Components become floor(scale * x), and a score is the inner product of two such vectors; equal
    scores go by the smaller vec_id.  The positives of an anchor are its best rows of the same label,
    itself excluded.  For each, the best rows of other labels that score ``low`` to ``high`` percent
    of the positive are returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Anchors and positives without any have no row.

    Rows take no part if an id, label, vector or component is NULL, not finite or too large for exact
    scores (2^24 after scaling), or if the vector is empty.  A shorter vector counts as ending in
    zeros.  Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & usable)
    single = valid.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("_row")).select("vec_id", "_row.*")
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    rows = stored(single.mapInArrow(lambda b: _summarised(b, size, scale), "vec_id long, label long, vector binary, summary binary"), "segment-summaries")
    queries = rows.where(anchor)
    everything = F.struct(F.lit(0).cast("long").alias("target"), F.lit(-_MOST).alias("low"), F.lit(_MOST).alias("high"))
    near = stored(best_matches(rows, queries.withColumn("targets", F.array(everything)), size, positives, True)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    band = F.struct(F.col("positive_id").alias("target"), (-floor_div(F.col("positive_score") * -low, 100)).alias("low"), floor_div(F.col("positive_score") * high, 100).alias("high"))
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(band).alias("targets"))  # no more than there are positives
    found = best_matches(rows, queries.join(wanted, "vec_id"), size, negatives, False)
    return found.select("anchor_id", F.col("target").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")) \
        .join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
