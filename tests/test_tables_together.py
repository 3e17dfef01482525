"""Set operations, patches and recoded values on small tables with NULLs."""

import pytest

from pyspark.sql import functions as F

from tablekit.functions.numbers import nan_to_null
from tablekit.operators.cleaning import recode
from tablekit.operators.joins import combine_first


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_combine_first(spark):
    a = spark.createDataFrame([(1, None, "a"), (2, 5.0, None)], "id int, x double, y string")
    b = spark.createDataFrame([(1, 1.0, "b"), (3, None, "c")], "id int, x double, y string")
    assert _rows(combine_first(a, b, ["id"], ["x", "y"])) == [(1, 1.0, "a"), (2, 5.0, None), (3, None, "c")]


def test_recode_and_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", float("nan")), (None, None)], "k string, x double")
    got = df.select(recode(F.col("k"), {"a": "A"}), recode(F.col("k"), {"a": "A"}, keep_unmapped=False), nan_to_null(F.col("x")))
    assert _rows(got) == [("A", "A", 1.0), ("b", None, None), (None, None, None)]
