"""Spelling variants, hard negatives and token counts against brute force."""

import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.llm import counting, negatives, spelling

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def expected_variants(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= 2 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = []
    for _ in range(700):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(4, 8)))
        words += [word] * rng.choice([1, 3, 4, 7, 20, 60])
    # Runs of one letter, where an edit has many places, and chains of ever rarer words.
    words += ["a" * k for k in range(4, 40) for _ in range(3 * k)] + [None, None, None, None, "", "", ""]
    words += [w for i in range(9) for w in ["q" * i + "zyxwvuts"] * (3 << i)]
    got = [tuple(r) for r in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(5)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_variants(words)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_letters(spark, docs, rows):
    data = [(1, "Ab-cÉd×e9ZZ"), (2, None), (3, ""), (3, "x")]
    got = spelling.words_of(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, "ab"), (1, "cÉd×e"), (1, "zz"), (3, "x")]
    assert spelling.spelling_variants(spelling.words_of(docs)).count() == len(expected_variants(
        [w for _, t, *_ in rows for w in spelling_words(t)]))


def spelling_words(text):
    import re
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})))


def expected_negatives(data, every):
    usable = {}
    for i, v, label in data:
        if i is None or label is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        if i not in usable or (label, v) < usable[i]:
            usable[i] = (label, v)
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = set()
    for a in (i for i in rows if i % every == 0):
        label, v = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            found = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps][:3]
            out |= {(a, p, rank, i, -ps, -s) for rank, (s, i, _) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("kind", ["clusters", "ties", "plain"])
def test_negatives_equal_brute_force(spark, kind, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "BLOCK", 64)
    rng = random.Random(len(kind))
    centres = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(4)]
    # Quarters of whole numbers are the same in 32 and in 64 bits.
    step = {"clusters": 0.25, "ties": 1.0, "plain": 0.25}[kind]
    data = []
    for i in range(600):
        centre = centres[i % 4] if kind != "plain" else [0.0] * 24
        data.append((i, [round((c + rng.gauss(0, 0.6)) / step) * step for c in centre], i % 4 if i % 9 else rng.randrange(4)))
    data += [(1000, None, 1), (1005, [1.0] * 24, None), (1010, [], 1), (1015, [1.0, None] * 12, 1), (1020, [float("nan")] * 24, 1),
             (1025, [float("-inf")] * 24, 1), (None, [1.0] * 24, 1), (1030, [2.0, 1.0], 2), (5, [9.0] * 24, 3), (5, [9.0] * 24, 3)]
    frame = spark.createDataFrame([(*r, "x") for r in data], "vec_id long, embedding array<float>, label int, score string").repartition(4)
    got = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()]
    want = expected_negatives(data, 5)
    assert want and len(got) == len(set(got)) and set(got) == want
    assert negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a vocabulary file")
def test_counts_equal_the_tokenizers_library(spark, docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(8)
    odd = ["x<|endoftext|>y <|endoftext|>", "a" * 3000, " " * 3000 + "x", "é 😀  \n\t it's 12,5" * 90, "\n " * 900, None, ""]
    odd += ["".join(rng.choice(["a", " ", "  b", "'s", "\n", "<|endoftext|>", "wörd", "1", ".", " ", "😀"]) for _ in range(900)) for _ in range(30)]
    data = [*((d, t) for d, t, *_ in rows), *((9000 + i, t) for i, t in enumerate(odd)), (None, "no id"), (7, "same id")]
    want = sorted((d or -1, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for d, t in data)
    frame = spark.createDataFrame([(*r, 1) for r in data], "doc_id long, text string, n int").repartition(3)
    for chunk, overlap in ((1 << 15, 1 << 9), (64, 8), (50, 50)):
        got = counting.count_tokens(frame, TOKENIZER, chunk, overlap).collect()
        assert sorted((r.doc_id or -1 if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert counting.count_tokens(docs.where("false"), TOKENIZER).count() == 0
