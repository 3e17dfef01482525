"""Language identification by words first, character n-grams second.

Each known word has a log frequency per language.  A word never seen in training falls back to its
character n-grams: the longest length at which any of them is known decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F, types as T

from tablekit.llm.common import stored

UNKNOWN = "und"
WORD = r"[\p{L}\p{M}]+"  # letters with their accents and vowel signs, in training and prediction alike
LETTERS = regex.compile(WORD)
MAX_GRAM = 4
_CACHE = 300_000  # scores of unseen words that a task keeps
_STEP = 100_000  # words of a text that are scored at a time


@dataclass
class LanguageModel:
    """Log frequencies per language: one row of ``table`` for each of ``words``, then for each of ``grams``.

    Words and n-grams stay Arrow texts until a task looks them up, which keeps the model small where it
    is made and sent from.
    """

    languages: list[str]
    words: pa.Array
    grams: pa.Array
    table: np.ndarray

    def places(self) -> tuple[dict[str, int], dict[str, int]]:
        """The row of each word and of each n-gram."""
        n = len(self.words)
        return dict(zip(self.words.to_pylist(), range(n))), dict(zip(self.grams.to_pylist(), range(n, len(self.table))))


def train(docs: DataFrame, sample_docs: int = 10_000, min_count: int = 2) -> LanguageModel:
    """Fit on the labelled rows of ``docs`` (doc_id, text, lang).

    At most about ``sample_docs`` documents are used, the same number of each language where it has
    as many, chosen by a hash of their doc_id; this also bounds the model that each task gets.  Words seen fewer than ``min_count`` times only count
    towards n-grams.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    each = sample_docs / max(1, sizes.count())
    chosen = labelled.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 30)) < F.lit(each * (1 << 30)) / F.col("docs"))
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    counts = stored(chosen.select("lang", F.explode(words).alias("item")).groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")), "language-words")
    edged = F.concat(F.lit("<"), F.col("item"), F.lit(">"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length("item") + 3 - k, F.lit(1))), lambda i, k=k: F.substring(edged, i, F.lit(k)))
             for k in range(1, MAX_GRAM + 1)]
    pieces = counts.select("lang", "n", F.explode(F.concat(*grams)).alias("item")).groupBy("lang", "item").agg(F.sum("n").alias("n"))
    both = counts.where(F.col("n") >= min_count).withColumn("size", F.lit(0)).unionByName(
        pieces.where(F.col("n") >= min_count).withColumn("size", F.length("item")))
    rows = both.orderBy("size", "item", "lang").toArrow()  # bounded by the sample
    languages = sorted(rows["lang"].unique().to_pylist())
    known = {True: [], False: []}  # words, n-grams
    blocks = []
    for size in rows["size"].unique().to_pylist():
        part = rows.filter(pc.equal(rows["size"], size))
        # Items stay Arrow texts: as a NumPy array, every one would take the room of the longest.
        item = part["item"].combine_chunks().dictionary_encode()
        language = pc.index_in(part["lang"], pa.array(languages, pa.string()))
        table = np.zeros((len(item.dictionary), len(languages)))
        np.add.at(table, (item.indices.to_numpy(), language.to_numpy()), part["n"].to_numpy())
        known[size == 0].append(item.dictionary)
        blocks.append(np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(item.dictionary))))
    words, grams = (pa.chunked_array(known[k], pa.string()).combine_chunks() for k in (True, False))
    return LanguageModel(languages, words, grams, np.concatenate(blocks) if blocks else np.zeros((0, 0)))


class _Scores(dict):
    """Row number in ``table`` of each word's scores; unseen words get a row when first asked for."""

    def __init__(self, model: LanguageModel):
        self.words, self.grams = model.places()
        super().__init__(self.words)
        self.model, self.end = model, len(model.table)
        self.table = np.concatenate([model.table, np.zeros((_CACHE, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        edged, grams = f"<{word}>", self.grams
        row = np.zeros(len(self.model.languages))
        for k in range(min(MAX_GRAM, len(edged)), 0, -1):
            known = [grams[g] for i in range(len(edged) - k + 1) if (g := edged[i:i + k]) in grams]
            if known:
                row = self.model.table[known].mean(axis=0)
                break
        self.table[self.end] = row
        self[word] = self.end
        self.end += 1
        return self.end - 1

    def make_room(self, more: int) -> None:
        if self.end + more > len(self.table):
            self.clear()
            self.update(self.words)
            self.end = len(self.model.table)


def _predict_text(text: str | None, scores: _Scores, languages: list[str]) -> tuple[str, float]:
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    words = LETTERS.findall(text.lower())
    total = np.zeros(len(languages))
    for a in range(0, len(words), _STEP):
        scores.make_room(_STEP)
        total += scores.table[[scores[w] for w in words[a:a + _STEP]]].sum(axis=0)
    # Neighbouring words aren't independent evidence, so no text counts as more than ten of them.
    likely = total / len(words) * min(len(words), 10)
    chance = np.exp(likely - likely.max())
    best = int(chance.argmax())
    return languages[best], float(chance[best] / chance.sum())


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    ``lang_pred`` is a language of the model, or "und" with score 0 where the text is NULL or has
    no letter, or the model is empty.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        scores = _Scores(known)
        for batch in batches:
            found = [_predict_text(text, scores, known.languages) for text in batch.column("text").to_pylist()]
            names, chances = zip(*found) if found else ((), ())
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(chances, pa.float64()))

    plain = docs.drop("lang_pred", "score")
    schema = T.StructType([*plain.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return plain.mapInArrow(batches_of, schema)
