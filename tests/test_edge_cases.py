"""Operator edge cases on tiny hand-made tables: gaps, ties, constant columns, bin edges,
as-of matches, dirty numbers, NULL keys and exact positions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablekit.functions.numbers import decimal_text_to_double
from tablekit.functions.time import micros_between, month_label, trunc_hour
from tablekit.operators.charts import box_stats, histogram
from tablekit.operators.joins import asof_intervals, asof_within, interval_table
from tablekit.operators.positions import with_positions
from tablekit.operators.quantiles import exact_quantiles, observed_quantiles

T0 = datetime(2024, 1, 1)


def gaps(spark):
    vals = [None, 1.0, None, None, 4.0, None]
    rows = [(i, "a", T0 + timedelta(hours=i), v) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "i int, k string, t timestamp_ntz, v double")


def by_i(df, col):
    return [r[col] for r in df.orderBy("i").collect()]


def test_positions_exact_with_many_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("o"))
    pos = with_positions(df, ["g"], ["o"], partitions=16).collect()
    for g in range(3):
        got = sorted((r["o"], r["_pos"]) for r in pos if r["g"] == g)
        assert [p for _, p in got] == list(range(len(got)))


def test_whole_table_positions(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("o"))
    got = sorted((r["o"], r["_pos"]) for r in with_positions(df, [], ["o"], partitions=7).collect())
    assert [p for _, p in got] == list(range(500))


def test_quantiles_with_ties_and_single_value(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("a", 5.0), ("b", 2.0), ("c", None)], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.99], ["g"]).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["q50"] == 5.0 and got["b"]["q99"] == 2.0
    approx = {r["g"]: r for r in observed_quantiles(df, "v", [0.5], ["g"]).collect()}
    assert approx["a"]["q50"] == 5.0


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,)], "x double")
    counts = [r["count"] for r in histogram(df, "x", 5).orderBy("bin").collect()]
    assert counts == [1, 1, 1, 0, 1]
    const = histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 4).orderBy("bin").collect()
    assert const[0]["left"] == 2.5 and const[-1]["right"] == 3.5 and sum(r["count"] for r in const) == 2


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    b = box_stats(df, "x").first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert b["whisker_hi"] == 4.0 and b["n_outliers"] == 1


def test_asof_backward_and_tolerance(spark):
    left = spark.createDataFrame([(i, "k", T0 + timedelta(minutes=t)) for i, t in enumerate([0, 1, 2, 4])],
                                 "id int, key string, t timestamp_ntz")
    right = spark.createDataFrame([(1, "k", T0 + timedelta(minutes=1), 10.0), (2, "k", T0 + timedelta(minutes=3), None)],
                                  "rid int, key string, rt timestamp_ntz, v double")
    iv = interval_table(right, "key", "rt", "rid").withColumnRenamed("key", "rkey")
    got = asof_intervals(left, iv, "key", "t", "rkey").orderBy("id").collect()
    assert [r["v"] for r in got] == [None, 10.0, 10.0, None]
    within = asof_within(left, right, "key", "t", "key", "rt", 90 * 1_000_000, "id", "rid").orderBy("id").collect()
    assert [r["_match"]["rid"] if r["_match"] else None for r in within] == [None, 1, 1, 2]


def test_dirty_numbers(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("n/a",), ("",), (None,), ("1e3",), ("3,5",)], "s string")
    assert [r[0] for r in df.select(decimal_text_to_double(F.col("s"))).collect()] == [12.0, 7.0, None, None, None, None, None]
    assert df.select(decimal_text_to_double(F.col("s"), decimal_comma=True)).collect()[-1][0] == 3.5


def test_time_helpers_ignore_the_session_zone(spark):
    # 02:30 on this date does not exist in New York (the test session's zone).
    df = spark.createDataFrame([(datetime(2023, 3, 12, 1, 50), datetime(2023, 3, 12, 2, 30))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(micros_between(F.col("a"), F.col("b")).alias("d"), trunc_hour(F.col("b")).alias("h"),
                  month_label(F.col("b")).alias("m")).first()
    assert r["d"] == 40 * 60 * 1_000_000 and r["h"] == datetime(2023, 3, 12, 2, 0) and r["m"] == "2023-03"


def test_quantiles_where_most_rows_share_one_value(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(7).cast("double").alias("v"))
    values = sorted(r["v"] for r in df.collect())
    got = exact_quantiles(df, "v", [0.001, 0.5, 0.995]).first()
    for name, q in (("q0", 0.001), ("q50", 0.5), ("q100", 0.995)):
        at = q * (len(values) - 1)
        low, high = values[math.floor(at)], values[math.ceil(at)]
        assert math.isclose(got[name], low + (at - math.floor(at)) * (high - low))
    assert observed_quantiles(df, "v", [0.995], names=["x"]).first()["x"] == values[int(0.995 * 4999)]
    assert exact_quantiles(df.where("v < 0"), "v", [0.5]).first().asDict() == {"n": 0, "q50": None}
