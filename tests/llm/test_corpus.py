"""Mixing, packing, archives and token files."""

import gzip
import io
import math
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tablekit.llm import mixing, tokens, warc
from tablekit.session import new_work_dir


def water_filled(sizes, weights, share, limit):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while open_ and left > 1e-9:
        total, over = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= limit * sizes[s]:
                over += target[s] - limit * sizes[s]
                target[s] = limit * sizes[s]
                open_.discard(s)
        left = over
    return target


def test_mix(docs, rows):
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    target = water_filled(sizes, (5, 2, 1), 1.5, 2)
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source], abs_tol=1e-6)
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        taken[r.source] += r.taken
    largest = max(r.size for r in got)
    assert all(abs(taken[s] - target[s]) <= largest for s in target)
    assert set(mixing.mix(docs.repartition(5)).collect()) == set(got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


@pytest.fixture(scope="module")
def pages(spark):
    # Invented pages; one payload holds the bytes that start a gzip member.
    long = "<p>é" + "wörd " * 400
    data = [(1, "http://a/\r\nx y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
            (7, "u", "\x1f\x8b\x08" * 900), (8, "u", "".join(chr(33 + i * i % 900) for i in range(200_000))), (None, "u", "x")]
    return spark.createDataFrame(data, "page_id long, url string, html string")


@pytest.mark.parametrize("split", [1 << 24, 997, 64])
def test_archives_round_trip(spark, pages, split):
    folder = new_work_dir(spark, "test-warc")
    archives = warc.write_archives(pages.coalesce(2), folder)
    got = {r.page_id: r for r in warc.read_archives(archives, folder, split).collect()}
    want = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert {p: r.payload_bytes for p, r in got.items()} == {p: len(h) for p, h in want.items()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload) == ("revisit", 2, None)
    assert got[1].payload_digest == got[2].payload_digest
    assert all(r.payload == want[p] and r.record_type == "response" for p, r in got.items() if p != 1)


class ShortReads(io.BytesIO):
    """A file that hands out at most ``step`` bytes at a time."""

    def __init__(self, data: bytes, step: int):
        super().__init__(data)
        self.step = step

    def read(self, size: int = -1) -> bytes:
        return super().read(self.step)


@pytest.mark.parametrize("step", [3, 64, 101, 1000])
def test_records_at_every_place_of_a_read_buffer(step):
    raw = [warc.record(i, "u", b"x" * (i % 7), None, "1970-01-01T00:00:00Z") for i in range(300)]
    members = [gzip.compress(r, mtime=0) for r in raw]
    data = b"".join(members)
    assert list(warc.records(ShortReads(data, step), 0, len(data))) == raw
    # From inside the first record, the search for the next one crosses the ends of buffers too.
    for start in range(1, len(members[0])):
        assert next(warc.records(ShortReads(data, step), start, len(data))) == raw[1]


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary file")
def test_token_files_round_trip(spark, docs, rows, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "BLOCK", 1000)
    plain = Tokenizer.from_file(TOKENIZER)
    odd = ["a  b \n c\n d", " x", "x ", "it's 12,5 €!\t\tnow", "<|endoftext|> a <|endoftext|>", "x  y  z", " ", "naïve 😀 words"]
    more = spark.createDataFrame([(5000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    every = sorted([*((d, t) for d, t, *_ in rows), *((5000 + i, t) for i, t in enumerate(odd))])
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in
           tokens.token_summary(docs.select("doc_id", "text").unionAll(more), TOKENIZER, file_docs=20).collect()}
    start, want = 0, {}
    for doc_id, text in every:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_damaged_blocks_are_noticed():
    coder = tokens.Coder(tokens.np.full(16, (1 << tokens.BITS) // 16, np.uint64))
    ids = np.arange(5000, dtype=coder.kind) % 16
    data = bytearray(coder.encode(ids))
    assert (coder.decode(bytes(data)) == ids).all()
    data[-3] ^= 1
    with pytest.raises(ValueError):
        coder.decode(bytes(data))


def plain_best_fit(sizes, sources, clusters, room, per_source):
    bins, placed = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        fits = [(left, k) for k, (left, s, c) in enumerate(bins)
                if left >= size and cluster not in c and (per_source is None or s.count(source) < per_source)]
        left, k = min(fits, default=(room, len(bins)))
        if k == len(bins):
            bins.append([room, [], set()])
        placed.append((k, room - left))
        bins[k][0] -= size
        bins[k][1].append(source)
        bins[k][2] |= {cluster} - {-1}
    return placed


def test_pipeline_stages_and_run(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join(rng.choice(["river", "stone", "walks", "under", "green", "hills", "seven", "birds", "often", "sing"]) for _ in range(60))
    texts = [text() for _ in range(20)]
    near = texts[1].split()
    near[30] = "mill"
    texts += [texts[0].upper(), texts[0], " ".join(near), "", None, "12 34"]
    data = [(i, t, "en", f"s{i % 2}", 5, 0.5, "y") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars int, score double, lang_pred string")
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    kept = corpus_pipeline.known_language(spark, frame, "")
    assert kept.columns == frame.columns and {(r.score, r.lang_pred) for r in kept.collect()} == {(0.5, "y")} and ids(kept) == list(range(23))
    single = corpus_pipeline.without_exact_copies(spark, kept, "")
    assert single.columns == frame.columns and ids(single) == [*range(1, 20), 21, 22]
    apart = corpus_pipeline.without_near_copies(spark, single, "")
    assert apart.columns == frame.columns and ids(apart) == [*range(1, 20), 21]
    mixed = corpus_pipeline.mixed_sources(spark, apart, "")
    assert mixed.columns == frame.columns and set(ids(mixed)) <= set(ids(apart))
    for name, part in (("some", frame), ("none", frame.where("false"))):
        part.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert set(ids(packed)) <= set(ids(apart)) and packed.isEmpty() == (name == "none")
