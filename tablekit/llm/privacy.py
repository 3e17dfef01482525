"""Find personal data, and the terms that give it away.

Base spans are e-mail addresses, IP addresses, payment card and phone numbers, found by pattern.
Corpus co-occurrence then estimates how much other terms reveal: a term that hardly ever occurs
except next to one and the same address or number identifies its owner just as well.  Terms whose
disclosure exceeds a threshold become spans of kind "term"; :func:`sanitised` generalises the base
spans to their kind and removes these terms.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.llm.common import let, stored

# Kind: pattern, in the order used for spans that start together.  Possessive quantifiers and
# look-behinds keep the search linear on very long runs; they match what the plain patterns do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_NEEDS = {"email": "@", "phone": "+", "ip": "."}  # texts without this character have no such span
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"[\p{L}\p{M}]+"
NEAR_TERMS = 5  # on either side of a span


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    each = F.split(F.reverse(digits), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(each, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(kind == "ip", match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"))
            .when(kind == "card", F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _nearest(gap: Column, side: Callable[[Column, Column], Column]) -> Column:
    """The end of ``gap`` that holds its nearest terms, whole ones; mostly a few characters will do."""
    part = lambda n: side(gap, F.lit(n))
    enough = lambda n: (F.length(gap) <= n) | (F.regexp_count(part(n), F.lit(TERM)) > NEAR_TERMS)
    return F.when(enough(60), part(60)).when(enough(3000), part(3000)).otherwise(gap)


def _matches(text: Column, kind: str) -> Column:
    """Matches of one kind in order: (kind, gap, match, before, after), gap being the characters
    since the match before and before/after the neighbouring text."""
    pattern = PATTERNS[kind]

    def of_gaps(gaps: Column) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.length(F.get(gaps, i)).alias("gap"), m.alias("match"),
            _nearest(F.get(gaps, i), F.right).alias("before"), _nearest(F.get(gaps, i + 1), F.left).alias("after")))

    found = let(F.split(text, pattern, -1), of_gaps)
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), found) if kind in _NEEDS else found


def base_spans(docs: DataFrame) -> DataFrame:
    """One row per base span of ``docs`` (doc_id, text), and one without a kind for texts with none.

    Columns: ``row`` (tells repeated doc_ids apart), ``doc_id, text_key, kind, start, end, match,
    before, after``; positions count characters from 0, the end excluded.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.array_compact(F.flatten(F.array(*[F.coalesce(_matches(F.col("text"), k), F.array().cast(_MATCHES)) for k in PATTERNS])))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    rows = numbered.select("row", "doc_id", F.xxhash64("text").alias("text_key"), F.explode_outer(every).alias("m")) \
        .select("row", "doc_id", "text_key", "m.*")
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
    ok = F.col("kind").isNotNull() & _valid(F.col("kind"), F.col("match"))
    # Failing matches go, but every text keeps at least the row that stands for it.
    return placed.withColumn("kind", F.when(ok, F.col("kind"))).where(ok | (F.coalesce("nth", F.lit(0)) == 0)) \
        .select("row", "doc_id", "text_key", "kind", "start", "end", "match", "before", "after")


_MATCHES = "array<struct<kind:string,nth:int,gap:int,match:string,before:string,after:string>>"


def revealing_terms(docs: DataFrame, spans: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Terms that disclose a protected entity: (term, disclosure).

    An entity is a distinct base match.  The share of a term's occurrences in the corpus that lie within
    five terms of one entity estimates P(entity | term).  ``disclosure`` is that share times (c + 1) /
    (c + 2), where c is the number of different surroundings they have: the less a term was seen,
    the less its share proves, and copies of one text prove no more than the text.
    """
    words = lambda side: F.regexp_extract_all(F.lower(side), F.lit(TERM), F.lit(0))
    near = F.concat(F.slice(F.reverse(words("before")), 1, NEAR_TERMS), F.slice(words("after"), 1, NEAR_TERMS))
    pairs = spans.where("kind is not null").select(
        F.lower("match").alias("entity"), F.xxhash64("before", "after").alias("context"), F.explode(near).alias("term"))
    # One row per different surroundings first: a passage copied many times then counts once.
    together = pairs.groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("contexts"), F.sum("n").alias("n"))
    proof = (F.col("contexts") + 1) / (F.col("contexts") + 2)
    # No share is above 1, so what the surroundings alone prove too little of needs no count.
    candidates = stored(together.where(proof >= threshold).groupBy("term").agg(F.max(F.col("n") * proof).alias("n")), "terms-near-entities")
    everywhere = _terms(docs).join(candidates.select("term"), "term").groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    return everywhere.join(candidates, "term").select("term", (F.col("n") / F.col("total")).alias("disclosure")) \
        .where(F.col("disclosure") >= threshold)


def _terms(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))).alias("term"))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every occurrence of ``terms`` in ``docs``: (doc_id, text_key, kind, start, end)."""
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    hits = stored(_terms(docs, "doc_id", key).join(terms, "term").select("doc_id", "text_key", "term").distinct(), "term-hits")
    texts = docs.select(F.col("doc_id").alias("_id"), key.alias("_key"), "text")
    found = hits.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))) \
        .dropDuplicates(["doc_id", "text_key", "term"])
    # Terms consist of letters and marks only, so they need no quoting.
    whole = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}])"), F.col("term"), F.lit(r"(?![\p{L}\p{M}])"))
    gaps = found.select("doc_id", "text_key", "term", F.posexplode(F.transform(F.split("text", whole, -1), lambda g: F.length(g))).alias("nth", "gap"))
    upto = Window.partitionBy("doc_id", "text_key", "term").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    last = Window.partitionBy("doc_id", "text_key", "term")
    start = (F.sum("gap").over(upto) + F.col("nth") * F.length("term")).cast("long")
    return gaps.withColumn("start", start).withColumn("_last", F.max("nth").over(last)).where("nth < _last").select(
        "doc_id", "text_key", F.lit("term").alias("kind"), "start", (F.col("start") + F.length("term")).alias("end"))


def all_spans(docs: DataFrame, **options) -> DataFrame:
    """Base and term spans: (row, doc_id, text_key, kind, start, end), at least one row per text."""
    spans = stored(base_spans(docs), "base-spans")
    terms = stored(revealing_terms(docs, spans, **options), "revealing-terms")
    more = stored(term_spans(docs, terms), "term-spans")
    rows = spans.select("row", "doc_id", "text_key").distinct()
    m = more.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kind", "start", "end")
    placed = rows.join(m, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    columns = ["row", "doc_id", "text_key", "kind", "start", "end"]
    return spans.select(*columns).unionByName(placed.select(*columns))


def personal_data(docs: DataFrame, **options) -> DataFrame:
    """What each whole text of ``docs`` (doc_id, text) gives away.

    Returns one row per row of ``docs``: ``doc_id, n_email, n_ip, n_card, n_phone, n_term``,
    ``base_sha256`` (SHA-256 of the base spans as text) and ``spans`` (all spans as text), where a
    span reads kind:start:end and spans are in order of start, then kind, joined by commas.  A NULL
    text counts as empty.  Options as in :func:`revealing_terms`.
    """
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    shown = F.concat_ws(":", "kind", "start", "end")
    span = F.when(F.col("kind").isNotNull(), F.struct(F.col("start").alias("start"), rank.alias("rank"), shown.alias("shown"), F.col("kind").alias("kind")))
    grouped = all_spans(docs, **options).groupBy("row", "doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS], F.sort_array(F.collect_list(span)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "term")
    return grouped.select("doc_id", *[f"n_{k}" for k in KINDS],
                          F.sha2(F.array_join(base["shown"], ","), 256).alias("base_sha256"),
                          F.array_join(F.col("found.shown"), ",").alias("spans"))


def sanitised(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data taken out of ``text``: base spans are generalised to their kind,
    such as "[email]", and revealing terms removed.  Where spans overlap, the earlier one counts,
    and of those that start together the longest.  NULL texts stay NULL."""
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    spans = all_spans(docs, **options).where("kind is not null").select("doc_id", "text_key", "kind", "start", "end").distinct()
    listed = spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", (-F.col("end")).alias("end"), "kind"))).alias("_spans"))
    s = listed.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_spans")
    joined = docs.withColumn("_text_key", key).join(s, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    empty = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        until = F.substring(F.col("text"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.when(span["start"] < done["at"], done).otherwise(
            F.struct(F.concat(done["text"], until, mark).alias("text"), (-span["end"]).alias("at")))

    clean = F.aggregate("_spans", empty, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))))
    return joined.select(*[F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns])
