"""Edge cases of single operators, with rows made up for each test."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tablekit.functions.numbers import floor_div, pos_mod, round_half_even
from tablekit.functions.time import iso_utc_to_ntz
from tablekit.plans.workbooks import IncrementalWorkbookLoader
from tablekit.session import new_work_dir
from tablekit.sources.tables import read_csv


def test_numbers(spark):
    big = 2**60 + 1
    row = spark.range(1).select(
        round_half_even(F.lit(1.015), 2), round_half_even(F.lit(2.5)), pos_mod(F.lit(7), -3), pos_mod(F.lit(-7), 3),
        floor_div(F.lit(big), 1), floor_div(F.lit(-7), 2), floor_div(F.lit(7), 0), pos_mod(F.lit(7), 0)).first()
    assert tuple(row) == (1.01, 2.0, -2, 2, big, -4, None, None)


@pytest.mark.parametrize("text, ok", [("2023-05-01T10:00:00Z", True), (" 2023-05-01T10:00:00.25+00:00", True),
                                      ("2023-05-01T10:00:00+02:00", False), ("2023Z", False), ("2023-05-01T10:00:00", False), ("x", False)])
def test_only_utc_times_are_read(spark, text, ok):
    assert (spark.range(1).select(iso_utc_to_ntz(F.lit(text))).first()[0] is not None) == ok


def test_missing_value_tokens_in_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,s\n1,x\nNA,n/a\nbad,"y,z"\n')
    read = lambda on_bad: read_csv(spark, str(tmp_path), "n int, s string", na_values=["NA", "n/a"], on_bad=on_bad)
    assert [(r.n, r.s) for r in read("drop").collect()] == [(1, "x"), (None, None)]
    assert [r.n for r in read("flag").where("_corrupt_record is null").collect()] == [1, None]
    with pytest.raises(Exception, match="malformed row"):
        read("fail").collect()


def test_damaged_load_list_stops_the_loader(spark):
    root = new_work_dir(spark, "test-loader")
    loader = IncrementalWorkbookLoader(spark, root)
    assert loader.loaded().isEmpty()
    spark.createDataFrame([(1, 0)], "file_id bigint, batch long").write.parquet(loader.manifest)
    for name in glob.glob(os.path.join(loader.manifest.removeprefix("file:"), "part-*")):
        with open(name, "wb") as part:  # damaged on purpose
            part.write(b"not a table")
    with pytest.raises(Exception):
        loader._next_batch()
