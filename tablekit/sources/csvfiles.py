"""Read very large CSV files in parallel, although quoted values may hold line breaks.

Whether a line break ends a record depends on the number of quotes before it in the whole file.  A first
pass counts the quotes in each byte range of a file; their running total tells every range whether it
starts inside a quoted value.  The second pass puts lines together to records.  Only records that cross
the end of a range are left in pieces, two per range at most, and joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

_EMPTY = "\ufdd0"  # stands for a quoted empty value; Unicode reserves it for such use inside programs
_PIECES = "file string, block long, opens boolean, text string"


def _records(batches: Iterator[pa.RecordBatch], inside: dict[tuple[str, int], bool], header: bool) -> Iterator[pa.RecordBatch]:
    """Whole records (block NULL), and the pieces of those that cross the ends of byte ranges."""
    at, held, opened, quoted, skip = None, [], True, False, False

    def rows(texts: list[str], piece: bool = False) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays([pa.array([at[0] if piece else None] * n, pa.string()), pa.array([at[1] if piece else None] * n, pa.int64()),
                                           pa.array([opened] * n), pa.array(texts, pa.string())], names=["file", "block", "opens", "text"])

    for batch in batches:
        files, blocks = batch.column("file").to_pylist(), batch.column("block").to_pylist()
        texts = batch.column("value").to_pylist()
        odd = (pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False) % 2).tolist()
        whole = []
        for file, block, text, flips in zip(files, blocks, texts, odd):
            if (file, block) != at:
                if whole:
                    yield rows(whole)
                    whole = []
                if held:
                    yield rows(["\n".join(held)], True)
                at, held, quoted = (file, block), [], inside[file, block]
                opened, skip = not quoted, header and block == 0
            held.append(text)
            quoted ^= bool(flips)
            if quoted:
                continue
            if skip:
                skip = False
            elif opened:
                whole.append(held[0] if len(held) == 1 else "\n".join(held))
            else:  # the end of a record that began in an earlier range
                yield rows(["\n".join(held)], True)
            held, opened = [], True
        if whole:
            yield rows(whole)
    if held:
        yield rows(["\n".join(held)], True)


def read_large_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """CSV files of any size as a table with the columns of ``schema``.

    Double quotes may enclose values, and stand twice inside them; records end with a line feed.  An
    empty value is NULL without quotes and an empty text with them.  Values are kept to the character,
    and one that its column's type can't hold is NULL.  Empty lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    inside = {(r.file, r.block): r.inside for r in ranges.collect()}  # one row per byte range, of 128 MB by default
    found = lines.mapInArrow(lambda b: _records(b, inside, header), _PIECES)
    # A piece that opens a record is followed by the others up to the next one that does.
    order = Window.partitionBy("file").orderBy("block", "opens")
    pieces = found.where("block is not null").withColumn("record", F.count_if("opens").over(order))
    joined = pieces.groupBy("file", "record").agg(F.array_join(F.sort_array(F.collect_list(F.struct("block", "opens", "text")))["text"], "\n").alias("text"))
    records = found.where("block is null").select("text").unionAll(joined.select("text")).where("text != ''")
    fields = spark.createDataFrame([], schema).schema.fields
    names = ", ".join(f"c{i} string" for i in range(len(fields)))
    options = {"sep": sep, "escape": '"', "emptyValue": _EMPTY, "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    cells = records.select(F.inline(F.array(F.from_csv("text", F.lit(names), options))))
    text = lambda i: F.when(F.col(f"c{i}") == _EMPTY, "").otherwise(F.col(f"c{i}"))
    return cells.select(*[(text(i) if f.dataType.simpleString() == "string" else F.col(f"c{i}").try_cast(f.dataType)).alias(f.name) for i, f in enumerate(fields)])
