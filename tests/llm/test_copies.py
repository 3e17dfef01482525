"""De-duplication against brute force."""

import hashlib
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablekit.llm import exact, fuse, repeats, similar
from tablekit.llm.components import components
from tablekit.session import new_work_dir


def ascii_lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("loads", [1, 2, 3])
def test_exact_groups(docs, rows, loads):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.exact_groups(docs, loads).collect()}
    assert got == {d: (max(g), len(g), d == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for d in g}


def test_without_copies_keeps_one_row_of_each_text(docs, rows):
    left = exact.without_copies(docs.unionAll(docs))
    assert left.columns == docs.columns
    assert Counter(ascii_lower(r.text) for r in left.collect()) == Counter({ascii_lower(t) for _, t, *_ in rows})


def test_rows_without_doc_id(spark):
    odd = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (3, "b")], "doc_id long, text string")
    assert sorted(r.text.lower() for r in exact.without_copies(odd).collect()) == ["a", "b"]
    assert {(r.doc_id, r.component_id) for r in similar.similar_groups(odd).collect()} == {(None, None), (3, 3)}
    assert repeats.without_repeats(odd).count() == 4


def test_empty_tables(docs):
    none = docs.where("false")
    for result in (exact.exact_groups(none), exact.without_copies(none), similar.similar_groups(none), similar.one_of_each_group(none), repeats.without_repeats(none)):
        assert result.count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 7, 300, 40_000])
def test_filter_never_misses(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 1 << 62, n), rng.integers(0, 1 << 62, 50_000)
    made = fuse.build_filter(np.concatenate([keys, keys[:2]]))
    assert fuse.might_contain(made, keys).all()
    assert fuse.might_contain(made, others).mean() < 0.01


def gram_sets(rows, n):
    words = {d: ascii_lower(t).split() for d, t, *_ in rows}
    return {d: set(zip(*[w[i:] for i in range(n)])) if len(w) >= n else {tuple(w)} - {()} for d, w in words.items()}


def smallest_reachable(ids, edges):
    to = {i: i for i in ids}
    while True:
        new = dict(to)
        for a, b in edges:
            new[a] = new[b] = min(new[a], new[b])
        if new == to:
            return to
        to = new


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_groups(docs, rows, n, percent):
    sets = gram_sets(rows, n)
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = smallest_reachable(sets, linked)
    got = similar.similar_groups(docs, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(s), group[d]) for d, s in sets.items()}
    partners = {d: len({frozenset(sets[b if a == d else a]) for a, b in linked if d in (a, b)} - {frozenset(sets[d])}) for d in sets}
    assert {r.doc_id: r.n_links for r in got} == partners


def test_slices_of_a_large_block_find_the_same_links(docs, monkeypatch):
    whole = set(similar.similar_groups(docs, 4, 85).collect())
    monkeypatch.setattr(similar, "SLICE_GRAMS", 100)
    assert set(similar.similar_groups(docs, 4, 85).collect()) == whole


def test_texts_of_a_large_block_are_stored_once(spark, monkeypatch):
    words = " ".join(f"w{i}" for i in range(100))
    near = spark.createDataFrame([(i, f"{words} end{i}") for i in range(40)], "doc_id long, text string")
    folders = []

    def noted(spark, name):
        folders.append(new_work_dir(spark, name))
        return folders[-1]

    monkeypatch.setattr(similar, "SLICE_GRAMS", 300)  # the block has 13 slices
    monkeypatch.setattr(similar, "new_work_dir", noted)
    assert {(r.component_id, r.n_links) for r in similar.similar_groups(near).collect()} == {(0, 39)}
    assert [spark.read.parquet(f).count() for f in folders] == [40]


def test_slices_are_compared_in_little_memory(tmp_path):
    """Room for one slice's index, not for one over both."""
    rng = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(500)])
    texts = [" ".join(words[rng.integers(0, 500, 2000)]) for _ in range(100)]
    for part in (0, 1):
        (tmp_path / f"component=1/slice={part}").mkdir(parents=True)
        pq.write_table(pa.table({"doc_id": range(part, 200, 2), "text": texts}), tmp_path / f"component=1/slice={part}/0.parquet")
    pairs = pa.RecordBatch.from_pylist([{"component": 1, "low": 0, "high": 1}])
    tracemalloc.start()
    try:
        found = pa.Table.from_batches(similar._search_slices([pairs], str(tmp_path), 5, 80))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found["n_links"].to_pylist() == [1] * 200
    assert peak < 40 * 400_000  # bytes for each n-gram of the two slices


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for size in range(1, 400, 3):
        every = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        away = rng.permutation(size)[:(100 - percent) * size // 100]
        cut = rng.integers(0, len(away) + 1)
        a, b = np.delete(every, away[:cut]), np.delete(every, away[cut:])
        assert len(np.intersect1d(similar.signatures(a, percent), similar.signatures(b, percent)))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 200), (7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({i for e in edges for i in e}, edges)
    assert got == {i: c for i, c in want.items() if i != c}


def test_components_whatever_the_order_of_ids(spark):
    rng = np.random.default_rng(11)
    edges = [(5, 3), (6, 5), (6, 1)]
    for first, size, many in ((100, 60, 0), (200, 80, 60), (300, 80, 100), (400, 300, 290)):
        ids = first * 10 + rng.permutation(size)
        ends = rng.integers(0, size, (many, 2)) if many else np.stack([np.arange(size - 1), np.arange(1, size)], axis=1)
        edges += [(int(ids[a]), int(ids[b])) for a, b in ends]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({i for e in edges for i in e}, edges)
    assert got == {i: c for i, c in want.items() if i != c}


@pytest.mark.parametrize("length", [20, 400])
def test_repeats_byte_by_byte(docs, rows, length):
    texts = {d: (t or "").encode() for d, t, *_ in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    want = {}
    for d, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(x and not y for x, y in zip(gone, b"\0" + gone))
        want[d] = (len(t), sum(gone), runs, bytes(c for c, x in zip(t, gone) if not x))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs, length, loads=3).collect()}
    assert got == want


def test_long_texts_are_indexed_in_parts(spark, monkeypatch):
    rng = np.random.default_rng(3)
    data = rng.integers(97, 120, 9000).astype(np.uint8).tobytes().decode()
    monkeypatch.setattr(repeats, "_PART", 1000)
    found = [np.concatenate(x) for x in zip(*repeats.anchors((data + data[2000:3000]).encode(), 400))]
    again = np.isin(found[0], [k for k, n in Counter(found[0].tolist()).items() if n > 1])
    covered = set().union(*(range(s, s + n) for s, n in zip(found[2][again], found[3][again])))
    assert set(range(2000, 2601)) | set(range(9000, 9601)) <= covered
    assert found[3].sum() == 10_000 - 399
