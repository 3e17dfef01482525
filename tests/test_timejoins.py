"""As-of joins and joins of periods against brute force."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablekit.functions.time import epoch_seconds_to_ntz
from tablekit.operators.timejoins import asof_join, overlap_join
from tablekit.sources.messages import flat_messages, quarantined_messages
from tablekit.sources.workbooks import _serial_to_ntz

START = datetime(2023, 1, 1)


def moment(rng, far=False):
    return START + timedelta(minutes=rng.randrange(3000)) + timedelta(days=rng.choice([0, 0, 900, 4000]) if far else 0)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", "c", None])  # one key holds most rows
    left = [(i, key(), moment(rng, True) if i % 40 else None) for i in range(900)]
    right = [(i, key() if i % 3 else "hot", moment(rng, True) if i % 50 else None) for i in range(500)] + [(900, "late", START)]
    return left, right, spark.createDataFrame(left, "id int, k string, t timestamp_ntz"), spark.createDataFrame(right, "rid int, k string, u timestamp_ntz")


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_equals_brute_force(tables, direction):
    left, right, l, r = tables
    got = {x.id: x.match and x.match.rid for x in asof_join(l, r, ["k"], "t", "u", direction, ["rid"]).collect()}
    assert len(got) == len(left)
    for i, k, t in left:
        found = [(abs(u - t), u, j) for j, key, u in right if t and u and k and key == k
                 and (direction == "nearest" or (u <= t if direction == "backward" else u >= t))]
        assert got[i] == min(found, default=(0, 0, None))[2], (i, k, t)


def test_asof_without_rows(tables):
    _, _, l, r = tables
    assert asof_join(l, r.where("false"), ["k"], "t", "u").where("match is not null").count() == 0
    assert asof_join(l.where("false"), r, ["k"], "t", "u").count() == 0


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(5)

    def periods(n):
        rows = []
        for i in range(n):
            a = moment(rng) if rng.random() > 0.1 else None
            length = rng.choice([timedelta(microseconds=1), timedelta(minutes=rng.randrange(90)), timedelta(days=rng.randrange(400))])
            rows.append((i, rng.choice(["hot", "hot", "hot", "b", None]), a, (a or START) + length if rng.random() > 0.1 else None))
        return rows

    a, b = periods(160), periods(120)
    schema = "id int, k string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    joined = overlap_join(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), ["k"])
    assert "NestedLoop" not in joined._jdf.queryExecution().toString()
    got = [(r.left.id, r.right.id) for r in joined.collect()]
    low, high = datetime(1, 1, 1), datetime(9999, 1, 1)
    want = {(i, j) for i, k, s, e in a for j, m, t, f in b if k and k == m and (s or low) < (e or high) and (t or low) < (f or high)
            and max(s or low, t or low) < min(e or high, f or high)}
    assert len(got) == len(set(got)) and set(got) == want


def test_times_out_of_range_are_null(spark):
    seconds = [1683000000.5, 1683000000000.0, 1683000000000000.0, 1e300, -1e300, float("nan"), None]
    got = spark.createDataFrame([(s,) for s in seconds], "s double").select(epoch_seconds_to_ntz(F.col("s"))).collect()
    assert [r[0] for r in got] == [datetime(2023, 5, 2, 4, 0, 0, 500000)] + [None] * 6
    days = spark.createDataFrame([(45000.5, 1900), (1e9, 1900), (1e20, 1904), (-1e20, 1904)], "d double, s int")
    assert [r[0] for r in days.select(_serial_to_ntz(F.col("d"), F.col("s"))).collect()] == [datetime(2023, 3, 15, 12), None, None, None]
    # Messages made up for this test: three of them state their time in other units.
    texts = ["1683000000", "1683000000000", "1683000000000000", "1e300"]
    raw = spark.createDataFrame([(i, START, "d", f'{{"site":"s","meter":"m","ts":{t},"kwh":1}}') for i, t in enumerate(texts)],
                                "msg_id long, received_at timestamp_ntz, device_id string, payload string")
    assert [r.msg_id for r in flat_messages(raw).collect()] == [0]
    assert {(r.msg_id, r.reason) for r in quarantined_messages(raw).collect()} == {(1, "bad_ts"), (2, "bad_ts"), (3, "bad_ts")}
