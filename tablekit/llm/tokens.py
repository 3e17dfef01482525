"""Token files: texts as token ids, packed with a range asymmetric numeral system (rANS).

One table of token frequencies serves all files.  Each block of ids is coded by itself, as many
interleaved streams that numpy advances together, and carries a checksum.  The places where blocks
start are kept at the end of a file, so any block can be read without those before it.
"""

from __future__ import annotations

import itertools
import json
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablekit.llm.common import file_system, part_name, stored
from tablekit.llm.vocabulary import encoding
from tablekit.session import new_work_dir

BITS = 20  # frequencies add up to 2^BITS
BLOCK = 1 << 18  # ids in a block
LANES = 1024
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<IIII")  # ids, lanes, words, checksum


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def tokenized(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text and ``end_id``, as little-endian integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(path)
        kind = id_type(coder.n_vocab)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [np.array([*coder.encode(t or "", allowed_special="all"), end_id], kind).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def frequencies(ids: DataFrame, vocabulary: int) -> np.ndarray:
    """Frequency table over all of ``ids``: at least 1 for every token, 2^BITS in all."""
    kind = id_type(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for x in batch.column("ids").to_pylist():
                total += np.bincount(np.frombuffer(x, kind), minlength=vocabulary) if len(x) > vocabulary else 0
                if len(x) <= vocabulary:
                    np.add.at(total, np.frombuffer(x, kind), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row per token at most
    counts = np.zeros(vocabulary)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    table = 1 + np.floor(counts * ((1 << BITS) - vocabulary) / max(1, counts.sum())).astype(np.int64)
    table[table.argmax()] += (1 << BITS) - table.sum()
    return table.astype(np.uint64)


@dataclass
class Coder:
    """Codes blocks of ids by a frequency table."""

    table: np.ndarray

    def __post_init__(self):
        self.before = np.cumsum(self.table) - self.table
        self.kind = id_type(len(self.table))
        self.symbols = np.repeat(np.arange(len(self.table), dtype=self.kind), self.table.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        lanes = max(1, min(LANES, len(ids) // 64))
        rows = np.zeros(-(-len(ids) // lanes) * lanes, self.kind)
        rows[:len(ids)] = ids
        rows = rows.reshape(-1, lanes)
        state, words = np.full(lanes, _LOW), []
        for row in rows[::-1]:
            share, before = self.table[row], self.before[row]
            full = state >= share << np.uint64(63 - BITS)
            words.append(state[full].astype("<u4"))
            state[full] >>= np.uint64(32)
            times = state // share
            state = (times << np.uint64(BITS)) + (state - times * share) + before
        packed = np.concatenate(words[::-1])
        return _HEAD.pack(len(ids), lanes, len(packed), zlib.crc32(ids.tobytes())) + state.astype("<u8").tobytes() + packed.tobytes()

    def decode(self, data: bytes) -> np.ndarray:
        count, lanes, size, check = _HEAD.unpack_from(data)
        state = np.frombuffer(data, "<u8", lanes, _HEAD.size).astype(np.uint64)
        words = np.frombuffer(data, "<u4", size, _HEAD.size + 8 * lanes).astype(np.uint64)
        rows, at = np.empty((-(-count // lanes), lanes), self.kind), 0
        for row in rows:
            slot = state & np.uint64((1 << BITS) - 1)
            row[:] = self.symbols[slot]
            state = self.table[row] * (state >> np.uint64(BITS)) + slot - self.before[row]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << np.uint64(32)) | words[at:at + len(low)]
            at += len(low)
        ids = rows.ravel()[:count]
        if zlib.crc32(ids.tobytes()) != check or (state != _LOW).any():
            raise ValueError("a block of token ids is damaged")
        return ids


def write_tokens(ids: DataFrame, folder: str, table: np.ndarray, files: int) -> DataFrame:
    """Write ``ids`` (doc_id, ids) in ascending order of doc_id to at most ``files`` files.

    Returns one row per file, in order: (file, path, docs, tokens).  A file holds its blocks, the
    doc_ids and their numbers of ids, and an index with the place of each block.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root)
        coder, name = Coder(table), part_name("tokens")
        docs, sizes, starts, held, waiting, at = [], [], [], [], 0, 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush(least: int) -> None:
                nonlocal held, waiting, at
                every = np.concatenate(held) if held else np.empty(0, coder.kind)
                while len(every) >= least and len(every):
                    starts.append(at)
                    at += out.write(coder.encode(every[:BLOCK]))
                    every = every[BLOCK:]
                held, waiting = [every], len(every)

            for batch in batches:
                docs += batch.column("doc_id").to_pylist()
                for x in batch.column("ids").to_pylist():
                    held.append(np.frombuffer(x, coder.kind))
                    sizes.append(len(held[-1]))
                    waiting += sizes[-1]
                    if waiting >= BLOCK:
                        flush(BLOCK)
            flush(1)
            tail = zlib.compress(json.dumps({"docs": docs, "sizes": sizes, "blocks": [*starts, at]}).encode())
            out.write(tail + struct.pack("<Q", len(tail)))
        if docs:
            yield pa.RecordBatch.from_pydict({"file": [name], "path": [f"{root}/{name}"], "docs": [len(docs)], "tokens": [sum(sizes)]})

    ordered = ids.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "file string, path string, docs long, tokens long"), "token-files")


def read_tokens(files: DataFrame, folder: str, table: np.ndarray) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids), ``start`` counting the ids of all
    documents before; ``ids`` are little-endian integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        coder = Coder(table)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_file(path) as file:
                    end = file.size() - 8
                    length = struct.unpack("<Q", file.read_at(8, end))[0]
                    index = json.loads(zlib.decompress(file.read_at(length, end - length)))
                    blocks = (coder.decode(file.read_at(b - a, a)) for a, b in itertools.pairwise(index["blocks"]))
                    held, rows = np.empty(0, coder.kind), []
                    for doc_id, size in zip(index["docs"], index["sizes"]):
                        parts = [held]
                        while (have := sum(map(len, parts))) < size:
                            parts.append(next(blocks))
                        held = np.concatenate(parts) if len(parts) > 1 else held
                        rows.append((doc_id, start, size, held[:size].tobytes()))
                        held, start = held[size:], start + size
                        if len(rows) == 1000:
                            yield _token_rows(rows)
                            rows = []
                    if rows:
                        yield _token_rows(rows)

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", "path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartitionByRange(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _token_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def token_summary(docs: DataFrame, path: str, end_id: int = 2, folder: str | None = None, file_docs: int = 20_000) -> DataFrame:
    """Write every whole text of ``docs`` (doc_id, text) to token files and describe what they hold.

    ``path`` names a vocabulary file of the tokenizers library.  Returns per document, as read back:
    ``doc_id, start, n_tokens`` (with the end id) and ``ids_crc32`` of its ids as 32-bit integers.
    A NULL text is empty; NULL doc_ids come first; repeated rows are documents of their own.
    """
    folder = folder or new_work_dir(docs.sparkSession, "tokens")
    ids = stored(tokenized(docs, path, end_id), "token-ids")
    table = frequencies(ids, encoding(path).n_vocab)
    files = write_tokens(ids, folder, table, ids.count() // file_docs + 1)
    kind = id_type(len(table))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(np.frombuffer(x, kind).astype("<u4").tobytes()) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(files, folder, table).mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
