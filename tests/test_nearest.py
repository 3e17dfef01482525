"""Nearest rows equal those of a comparison of all pairs, with ties, frequent values and small groups."""

import random

import pytest

from tablekit.operators.nearest import nearest_rows


@pytest.mark.parametrize("chunk_rows", [2, 7, 100_000])
def test_nearest_rows(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    rows = [(i, rng.choice(["a", "a", "a", None]), rng.choice([5, 5, rng.randrange(60), None]), i * 10) for i in range(200)]
    rows += [(200, "alone", 1, 0), (201, "pair", 1, 0), (202, "pair", 9, 7)]
    df = spark.createDataFrame(rows, "id long, kind string, size int, other int")
    got = {r.id: [tuple(n) for n in r.near] for r in nearest_rows(df, "id", "size", 4, ["kind"], ["other"], "near", chunk_rows).collect()}
    want = {i: [] if size is None else sorted((abs(size - s), j, o) for j, k, s, o in rows if k == kind and j != i and s is not None)[:4]
            for i, kind, size, _ in rows}
    assert got == want


def test_nearest_rows_without_groups_or_rows(spark):
    df = spark.createDataFrame([(1, 1.5), (2, 4.0), (3, 2.0)], "id long, x double")
    assert {r.id: [n.id for n in r.nearest] for r in nearest_rows(df, "id", "x", 1).collect()} == {1: [3], 2: [3], 3: [1]}
    assert nearest_rows(df.limit(0), "id", "x", 1).collect() == []
