"""The corpus operators applied to the stored tables.  Every job takes (spark, base)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm import counting, exact, fingerprints, language, mixing, packing, privacy, repeats, similar, tokens, warc
from tablekit.session import new_work_dir
from tablekit.sources.tables import read_table


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = new_work_dir(spark, "warc")
    archives = warc.write_archives(read_table(spark, base, "pages"), folder)
    return warc.read_archives(archives, folder).drop("payload")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact.exact_groups(read_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    return privacy.personal_data(read_table(spark, base, "documents"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and the next document."""
    return fingerprints.fingerprints(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model trained on three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar.similar_groups(read_table(spark, base, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur twice."""
    rest = repeats.without_repeats(read_table(spark, base, "documents"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often each document enters a mix of all sources."""
    return mixing.mix(read_table(spark, base, "documents"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to token files and describe what they hold."""
    return tokens.token_summary(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 2048 words."""
    return packing.pack(read_table(spark, base, "documents"))


def token_counts(spark: SparkSession, base: str, limit: int = 512) -> DataFrame:
    """Tokens of every document, and which ones exceed ``limit``."""
    counts = counting.count_tokens(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
