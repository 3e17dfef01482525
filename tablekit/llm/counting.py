"""Count tokens of texts of any length.

A huge text is cut into chunks that overlap, so that many tasks can encode it.  Each chunk is encoded
by itself and reports where words start that follow a blank, with the number of tokens before them.  The
vocabulary cuts a text from left to right without looking back, and a blank before a visible ASCII
character always starts a new piece.  So once two neighbouring chunks have such a start in common, both
give the same tokens from there on, and the counts are joined at that place.  Texts with a pair of
neighbours that have none in common are encoded again in larger chunks with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablekit.llm.common import stored
from tablekit.llm.vocabulary import encoding

CHUNK = 1 << 15  # characters in a chunk
OVERLAP = 1 << 9  # characters that a chunk shares with the next one
GROWTH = 8


def _whole_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = encoding(path).encode
    for batch in batches:
        counts = [len(encode(t, allowed_special="all")) if t else 0 for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])


def _chunk_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    coder = encoding(path)
    lengths, starts = np.zeros(coder.n_vocab, np.int64), np.zeros(coder.n_vocab, bool)
    for token in [*coder.token_byte_values(), *(s.encode() for s in coder.special_tokens_set)]:
        i = coder.encode_single_token(token)
        lengths[i] = len(token)
        starts[i] = token[:1] == b" " and b"!" <= token[1:2] <= b"~"
    pairs = pa.map_(pa.int64(), pa.int64())
    for batch in batches:
        counts, heads, tails = [], [], []
        for text, head, tail in zip(*(batch.column(c).to_pylist() for c in ("text", "head", "tail"))):
            ids = np.array(coder.encode(text, allowed_special="all"), np.int64)
            before = np.flatnonzero(starts[ids])
            place = (np.cumsum(lengths[ids]) - lengths[ids])[before]
            counts.append(len(ids))
            heads.append(list(zip(place[place < head].tolist(), before[place < head].tolist())))
            tails.append(list(zip((place[place >= tail] - tail).tolist(), before[place >= tail].tolist())))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("no"), pa.array(counts, pa.int64()), pa.array(heads, pairs), pa.array(tails, pairs)],
                                         names=["row", "no", "n", "head", "tail"])


def _chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Cut ``texts`` (row, text) into chunks (row, no, text, head, tail).

    The first ``head`` bytes of a chunk are also in the one before, those from ``tail`` on in the next."""
    parts = texts.select("row", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}"), F.lit(0)).alias("parts"))
    each = parts.select("row", F.inline(F.transform("parts", lambda part, i: F.struct(
        i.alias("no"), part.alias("part"), F.coalesce(F.left(F.get("parts", i + 1), F.lit(overlap)), F.lit("")).alias("more")))))
    return each.select("row", "no", F.concat("part", "more").alias("text"),
                       F.when(F.col("no") > 0, F.octet_length(F.left("part", F.lit(overlap)))).otherwise(0).alias("head"),
                       F.octet_length("part").alias("tail"))


def _joined(counted: DataFrame) -> DataFrame:
    """(row, n_tokens): chunks joined where both neighbours start a word; NULL if a pair has no such place."""
    order = Window.partitionBy("row").orderBy("no")
    following = counted.select("row", "n", "tail", F.lead("head").over(order).alias("next"))
    place = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    # Tokens that the next chunk counts before the common place are already in this one.
    share = F.when(F.col("next").isNull(), F.col("n")).otherwise(F.try_element_at("tail", place) - F.try_element_at("next", place))
    return following.select("row", share.alias("share")).groupBy("row").agg(
        F.when(F.count_if(F.col("share").isNull()) == 0, F.sum("share")).alias("n_tokens"))


def count_tokens(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Number of tokens of every whole text of ``docs`` (doc_id, text).

    ``path`` names a byte-level vocabulary file of the tokenizers library, whose counts these are,
    without tokens added around a text.  Returns one row per row of ``docs``: ``doc_id, n_bytes`` (in
    UTF-8) and ``n_tokens``.  A NULL text counts as empty; repeated rows count by themselves.
    """
    texts = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    huge = F.coalesce(F.char_length("text"), F.lit(0)) > chunk
    whole = texts.where(~huge).mapInArrow(lambda b: _whole_batches(b, path), "doc_id long, n_bytes long, n_tokens long")
    cut = stored(texts.where(huge).withColumn("row", F.monotonically_increasing_id()), "huge-texts")
    rest, done = cut, None
    while not rest.isEmpty():
        chunks = _chunks(rest, chunk, overlap).repartition("row", "no")
        counted = chunks.mapInArrow(lambda b: _chunk_batches(b, path), "row long, no int, n long, head map<long,long>, tail map<long,long>")
        joined = stored(_joined(counted), "chunk-counts")
        found = joined.where("n_tokens is not null")
        done = found if done is None else done.unionAll(found)
        rest = rest.join(joined.where("n_tokens is null"), "row", "left_semi")
        chunk, overlap = chunk * GROWTH, overlap * GROWTH
    return whole if done is None else whole.unionAll(cut.join(done, "row").select("doc_id", "n_bytes", "n_tokens"))
