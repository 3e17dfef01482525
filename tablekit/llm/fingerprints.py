"""Document fingerprints from closed syncmers.

A run of five words is kept as an anchor if, of the word pairs inside it, the one with the smallest
hash is the first or the last.  That depends on the five words alone, so a passage gives the same
anchors wherever it stands.  A fingerprint holds all anchors of a text in order, each with its place,
so the anchors that two fingerprints share say how much of the two texts is the same, and where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablekit.llm.common import let

_RUN = 5


def fingerprint(text: Column) -> Column:
    """All closed syncmers of five words in ``text``, in order: (hash, at), ``at`` being the words
    before it.  Texts without any, and shorter ones, count as one run."""
    words = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))), r"[\x20\x09-\x0D]+")
    word_hashes = F.transform(words, lambda w: F.xxhash64(w))

    def anchor(value: Column, at: Column) -> Column:
        return F.struct(value.alias("hash"), at.alias("at"))

    def closed(pairs: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            last = F.get(pairs, i + 3)
            inner = F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
            return F.when(F.least(first, last) <= inner, anchor(F.xxhash64(first, F.get(pairs, i + 2), last), i))
        return F.array_compact(F.transform(F.slice(pairs, 1, F.size(pairs) - 3), run))

    def of_hashes(hashes: Column) -> Column:
        pairs = F.transform(F.slice(hashes, 1, F.size(hashes) - 1), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))
        whole = F.array(anchor(F.xxhash64(hashes), F.lit(0)))
        return F.when(F.size(hashes) < _RUN, whole).otherwise(
            let(let(pairs, closed), lambda found: F.when(F.size(found) > 0, found).otherwise(whole)))

    return let(word_hashes, of_hashes)


def likeness(a: Column, b: Column) -> Column:
    """Share of the different anchor hashes of two fingerprints that both hold, from 0 to 1."""
    def share(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        return common / (F.size(sets["a"]) + F.size(sets["b"]) - common)
    return let(F.struct(F.array_distinct(a["hash"]).alias("a"), F.array_distinct(b["hash"]).alias("b")), share)


def as_text(marks: Column) -> Column:
    """A fingerprint as text: 16 hex digits of hash, a colon and the place of each anchor, joined by commas."""
    return F.array_join(F.transform(marks, lambda m: F.concat(F.lower(F.lpad(F.hex(m["hash"]), 16, "0")), F.lit(":"), m["at"])), ",")


def with_next(docs: DataFrame, columns: list[str], cell_rows: int = 2000) -> DataFrame:
    """Each row of ``docs`` with ``next_<column>`` of the row after it by descending doc_id.

    The last row is followed by the first; NULL doc_ids come last.  The rows are dealt into cells
    of about ``cell_rows`` neighbouring ids, so whole texts move once.  The lowest row of each cell
    also goes to the cell below, where its successor is.
    """
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ids = docs.select(key.alias("id"))
    cells = ids.count() // cell_rows + 1
    found = ids.agg(F.min("id"), F.percentile_approx("id", [i / cells for i in range(1, cells)] or [0.0], 20 * cells)).first()
    if found[0] is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    lows = sorted({found[0], *found[1]})
    # Two levels keep the search for a row's cell short however many cells there are.
    width = max(1, int(len(lows) ** 0.5))
    blocks = [lows[i:i + width] for i in range(0, len(lows), width)]
    below = lambda values, x: F.size(F.filter(values, lambda low: low <= x)) - 1
    table = F.from_json(F.lit(str(blocks)), "array<array<bigint>>")
    starts = F.from_json(F.lit(str([b[0] for b in blocks])), "array<bigint>")
    block = below(starts, key)
    cell = block * width + below(F.get(table, block), key)
    is_low = F.array_contains(F.get(table, block), key)
    down = F.pmod(cell - 1, F.lit(len(lows)))
    # In its own cell a lowest row only gives its columns to the row above it.
    role = F.when(is_low, F.array(F.struct(cell.alias("cell"), F.lit(1).alias("role")), F.struct(down.alias("cell"), F.lit(0).alias("role")))) \
        .otherwise(F.array(F.struct(cell.alias("cell"), F.lit(2).alias("role"))))
    dealt = docs.select("*", F.explode(role).alias("_at"))
    order = Window.partitionBy("_at.cell").orderBy(F.col("_at.role") != 0, F.desc(key), *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where("_at.role != 1").drop("_at")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text of ``docs`` (doc_id, text) and an edited version of it.

    In the edited version the last floor(n_chars / 2) characters are replaced by as many from the
    start of the next document by descending doc_id (all of it if it is shorter; the last document
    is followed by the first).  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  A NULL text counts as empty; repeated rows are
    documents of their own; texts without a closed syncmer have one anchor for the whole.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    # Fingerprints take more room than their texts, so only the texts move.
    edited = with_next(own, ["text"]).select(
        "doc_id", "text", "next_text",
        F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)).alias("edited"))
    marked = edited.select("*", *[fingerprint(F.col(text)).alias(mark) for text, mark in (
        ("text", "mark"), ("next_text", "next_mark"), ("edited", "edited_mark"))])
    return marked.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("mark")).alias("fingerprint"),
        as_text(F.col("edited_mark")).alias("edited_fingerprint"), likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
