"""Group spelling variants: words of a corpus that are one insertion, deletion or replacement apart.

A join on asymmetric signatures finds them.  The longer word of a pair (or either, if they are equally
long) gives two disjoint chunks, its halves; one edit leaves one of them whole.  The shorter word gives
the positional grams that such a chunk can meet, shifted by one place at most.  How far a gram is
shifted follows from the two lengths, so a word has four of them.  Words that share a signature are
then compared letter by letter inside the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablekit.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in the texts of ``docs``, with A-Z in lower case.

    A NULL or empty text has none; repeated rows count each time.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): each pair of ``words`` (word, n), all different, that one edit separates."""
    size = F.char_length("word")

    def signature(length, part, text):
        return F.struct(F.xxhash64(length, F.lit(part), text).alias("key"), F.lit(part).alias("part"), length.alias("length"))

    def halves(length, shift):
        """Signatures of the halves of a word of ``length``, the second one ``shift`` places earlier."""
        half = F.floor(length / 2).cast("int")
        return [signature(length, 0, F.substring("word", F.lit(1), half)), signature(length, 1, F.substring("word", half + 1 - shift, length))]

    chunks = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(F.array(*halves(size, 0))))
    grams = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), size.alias("a_length"),
                         F.inline(F.array(*halves(size, 0), *halves(size + 1, 1)))).drop("part").withColumnRenamed("length", "b_length")
    half = F.floor(F.col("length") / 2).cast("int")
    same_start = F.substring("a", F.lit(1), half) == F.substring("b", F.lit(1), half)
    met = chunks.join(grams, "key").where(
        (F.col("length") == F.col("b_length"))
        & ((F.col("a_length") < F.col("length")) | (F.col("a") < F.col("b")))
        & (same_start == (F.col("part") == 0))  # a pair that shares both halves counts once
        & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n")


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain in ``forms`` (word, form), which has no circles.

    Every round doubles the steps taken, and a form is always more frequent than its word, so that
    rounds stay few."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of every word that occurs in ``words`` (word: one row per occurrence).

    Words of at least ``least_length`` characters and ``least_count`` occurrences take part.  The
    form of a word is the most frequent word one edit away (the first in code-point order of equally
    frequent ones), if it occurs at least ``ratio`` times as often.  Returns per word: ``word, form``
    (NULL if none), ``root`` (the last word when forms are followed, or the word itself), ``n``
    occurrences, ``n_near`` words one edit away, and ``form_n``.  NULL words are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word")
    counted = stored(words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least_count), "word-counts")
    pairs = near_pairs(counted)
    sides = F.array(F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("near")),
                    F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near")))
    near = pairs.select(F.inline(sides)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    usual = -F.col("near.less") >= ratio * F.col("n")
    rows = stored(counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("near.less")).alias("form_n")), "spelling-forms")
    return rows.join(_followed(rows.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
