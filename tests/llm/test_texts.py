"""Privacy, fingerprints and language."""

import hashlib
import re

from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.llm import fingerprints, language, privacy

# Addresses and numbers are invented for these tests.
PERSONAL = [
    "write to a.b+c@mail-x.example.org_now@x.y.z, or x@y and @q.r",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 0010.02.3.255 1.2.3",
    "cards 4539 1488-0343 6467, 4539148803436467 4539148803436468 1 2 3 12345678901234567890",
    "calls +1 (555) 010-4477. +44 20 7946 0958 ext, +12 3, ++49 (0)30 901820 +1234567890123456",
    "ünï 😀 x@ex.com 😀 +49 30 1234567 192.168.0.300 192.168.0.30",
    "9" * 3000 + " " + "a" * 3000 + " " + "a.b" * 1000 + "@" + "c." * 2000 + "d",
    "", None,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}", k) for i, (k, p) in enumerate(BASE.items())
             for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(s, k) for _, _, s, k in sorted(found)]


def test_base_spans(spark, docs):
    texts = dict(enumerate(PERSONAL))
    got = {r.doc_id: r for r in privacy.personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        want = expected(text)
        assert got[i].spans == ",".join(s for s, _ in want), text
        assert got[i].base_sha256 == hashlib.sha256(got[i].spans.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k in BASE] == [sum(k == x for _, x in want) for k in BASE]
    assert privacy.personal_data(docs).count() == docs.count()


def test_terms_that_reveal_an_address(spark):
    texts = [f"today {w} asked Zorblax ann@ex.org about {v} and more" for w, v in (("she", "rain"), ("he", "wind"), ("they", "sun"), ("one", "fog"))]
    texts += ["today she asked about rain and more wind", "he asked about sun", "they saw fog today", "zorblaxes about"] * 3
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in privacy.personal_data(data).collect()}
    assert [got[i].n_term for i in range(5)] == [1, 1, 1, 1, 0]
    at = texts[0].index("Zorblax")
    assert f"term:{at}:{at + 7}" in got[0].spans
    clean = {r.doc_id: r.text for r in privacy.sanitised(data).collect()}
    assert clean[0] == "today she asked  [email] about rain and more" and clean[4] == texts[4]


def test_fingerprints(docs, rows):
    order = sorted(rows, key=lambda r: -r[0])
    got = {r.doc_id: r for r in fingerprints.fingerprints(docs).collect()}
    assert len(got) == len(rows)
    marks = {}
    for (doc_id, text, *_), following in zip(order, order[1:] + order[:1]):
        text, after = text or "", following[1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert marks.setdefault(text, got[doc_id].fingerprint) == got[doc_id].fingerprint
        assert 0 <= got[doc_id].near_edited <= 1 and 0 <= got[doc_id].near_next <= 1
    long = [got[d].near_edited for d, t, *_ in rows if t and len(t.split()) >= 120]
    assert 0.15 < sum(long) / len(long) < 0.6


def test_fingerprints_hold_every_anchor_and_its_place(spark):
    words = [f"w{i * i % 7919}" for i in range(6000)]
    shared = words[3000:3040]
    other = [f"v{i}" for i in range(6000)]
    data = [(2, " ".join(words)), (1, " ".join(other[:100] + shared + other[100:]))]
    got = {r.doc_id: r for r in fingerprints.fingerprints(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    long, short = ([a.split(":") for a in got[d].fingerprint.split(",")] for d in (2, 1))
    assert [int(at) for _, at in long] == sorted({int(at) for _, at in long}) and len(long) > 2000
    places = {h: int(at) for h, at in long}
    both = [(places[h], int(at)) for h, at in short if h in places]
    assert len(both) >= 5 and all(a - b == 2900 for a, b in both)
    a, b = {h for h, _ in long}, {h for h, _ in short}
    assert got[2].near_next == len(a & b) / len(a | b) > 0


def test_small_cells_give_the_same_neighbours(docs):
    pairs = lambda n: {(r.doc_id, r.next_doc_id) for r in fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id"], n).collect()}
    ids = sorted((r.doc_id for r in docs.collect()), reverse=True)
    assert pairs(3) == pairs(1000) == set(zip(ids, ids[1:] + ids[:1]))


def test_empty_tables(docs):
    none = docs.where("false")
    model = language.train(none)
    for result in (privacy.personal_data(none), privacy.sanitised(none), fingerprints.fingerprints(none), language.predict(none, model)):
        assert result.count() == 0
    assert {r.lang_pred for r in language.predict(docs, model).select("lang_pred").collect()} == {"und"}


def test_language_of_held_out_texts(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    found = language.predict(docs.where(held_out), language.train(docs.where(~held_out)))
    right, every = found.agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.97 * every


def test_documents_without_labels_stay(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, t, *_ in rows if any(map(str.isalpha, t or "")))


def test_language_of_odd_texts(docs):
    model = language.train(docs)
    got = {(r.text, r.lang_pred, r.score) for r in language.predict(docs, model).select("text", "lang_pred", "score").collect()}
    for text in ("", None, " \n ", "12 34"):
        assert (text, "und", 0.0) in got
    assert all(0 <= s <= 1 for _, _, s in got)


def test_words_are_cut_alike_in_training_and_prediction(spark):
    text = "हिन्दी भाषा ภาษาไทยนี้ café naïve x2y"
    cut = spark.createDataFrame([(text,)], "text string").select(F.regexp_extract_all("text", F.lit(language.WORD), F.lit(0))).first()[0]
    assert cut == language.LETTERS.findall(text) and cut[0] == "हिन्दी" and cut[3] == "café"


def test_a_rare_language_is_learnt(spark):
    many = [(i, "the cat and the dog walk over the green hill", "en") for i in range(3000)]
    few = [(5000 + i, "हिन्दी भाषा में यह एक वाक्य है", "hi") for i in range(6)]
    model = language.train(spark.createDataFrame(many + few, "doc_id long, text string, lang string"), sample_docs=40)
    assert model.languages == ["en", "hi"]
    got = language.predict(spark.createDataFrame([(1, "यह भाषा"), (2, "the hill")], "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in sorted(got)] == ["hi", "en"]


def test_terms_beside_long_words_and_single_sights(spark):
    long = "x" * 4000
    texts = [f"{w} Zorblax {long} ann@ex.org {v}" for w, v in (("she", "rain"), ("he", "wind"), ("they", "sun"))] + ["only Quimby bob@ex.org"]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = lambda **options: [r.n_term for r in sorted(privacy.personal_data(data, **options).collect())]
    assert found()[0] >= 1 and found()[3] == 0
    assert found(threshold=0.6)[3] == 2
