"""A corpus from raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, base) and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm import exact, language, mixing, packing, similar
from tablekit.session import new_work_dir
from tablekit.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents in one of the labelled languages; those without any letter go.

    Where no label says what the languages are, every document with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel in one, so that none of them can clash with the prediction.
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("other"))
    known = language.predict(rows, model).where(F.col("lang_pred") != language.UNKNOWN)
    return known.select(*["text" if c == "text" else F.col("other")[c].alias(c) for c in docs.columns])


def without_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word sequences."""
    return similar.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the mix into sequences of 2048 words, with the text of every piece."""
    return packing.packed_texts(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; each result is written before the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
