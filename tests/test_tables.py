"""Replaceable tables, and large CSV files read by many tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tablekit.plans import refresh, sites
from tablekit.session import new_work_dir
from tablekit.sources.csvfiles import read_large_csv
from tablekit.sources.versioned import VersionedTable
from tests.helpers import compare


def test_a_table_is_replaced_by_a_job_that_reads_it(spark, monkeypatch):
    table = VersionedTable(spark, new_work_dir(spark, "versioned"))
    assert table.version == 0 and table.state == {}
    table.replace(spark.range(5), {"step": 1})
    old = table.read()
    table.replace(table.read().where("id > 2"), {"step": 2})
    assert sorted(r.id for r in table.read().collect()) == [3, 4] and old.count() == 5 and table.state == {"step": 2}
    # A stop before the switch leaves the old version, and the next run takes its place.
    monkeypatch.setattr(VersionedTable, "_commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        table.replace(spark.range(9), {"step": 3})
    monkeypatch.undo()
    assert table.version == 2 and table.read().count() == 2
    assert table.replace(spark.range(0), {"step": 3}) == 3 and table.read().count() == 0


def test_parts_are_replaced_alone(spark):
    table = VersionedTable(spark, new_work_dir(spark, "versioned"))
    frame = lambda rows: spark.createDataFrame(rows, "k string, v int")
    table.replace(frame([("a/1", 1), ("b %", 2), ("b %", 3)]), {}, by="k")
    table.replace(frame([("b %", 4), ("c", 5)]), {}, by="k")
    assert sorted(map(tuple, table.read().collect())) == [("a/1", 1), ("b %", 4), ("c", 5)]
    assert sorted(map(tuple, table.read(["c", "x"]).collect())) == [("c", 5)]


def written(value):
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set(' ,"\n\r') else text


@pytest.mark.parametrize("split", [97, 1000, 1 << 27])
def test_large_csv_equals_what_was_written(spark, tmp_path, split):
    rng = random.Random(split)
    note = lambda: rng.choice([None, "", "x", 'say "hi"', "a,b", "line\nbreak", '"', '\n\n"', " lead", "tail ", "\r", "é😀", "z" * 300, "\n" * 250, '",\n"'])
    rows = [(i, note(), rng.choice([None, 0.1, 1e-7, -3.5e300]), note()) for i in range(700)]
    for part in range(2):
        lines = [",".join(map(written, r)) for r in rows[part::2]]
        (tmp_path / f"part{part}.csv").write_bytes(("id,note,x,more\n" + "\n".join(lines) + "\n" * part).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        table = read_large_csv(spark, str(tmp_path), "id long, note string, x double, more string")
        got = [tuple(r) for r in table.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got, key=lambda r: r[0]) == rows


def test_site_changes_in_two_deliveries(spark, base):
    changes = sites.distinct_changes(spark, base)
    middle = changes.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    table = VersionedTable(spark, new_work_dir(spark, "sites"))
    refresh.start_sites(table, sites.sites(spark, base))
    for part in (changes.where(F.col("change_id") <= middle), changes, changes):
        refresh.apply_site_changes(table, part)
    assert table.version == 3  # nothing was new in the last delivery
    compare(refresh.current_sites(table), sites.SITES_UPSERT_SQL, base)


def test_daily_energy_goes_on_after_a_stop(spark, base, monkeypatch):
    path, commit, done = new_work_dir(spark, "daily"), VersionedTable._commit, []

    def stops(table, number, content):
        if number == 4 and not done:
            done.append(number)
            raise OSError("stopped")
        commit(table, number, content)

    monkeypatch.setattr(VersionedTable, "_commit", stops)
    with pytest.raises(OSError):
        refresh.daily_energy_refresh(spark, base, path)
    assert VersionedTable(spark, path).version == 3
    compare(refresh.daily_energy_refresh(spark, base, path), refresh.DAILY_ENERGY_REFRESH_SQL, base)
    version = VersionedTable(spark, path).version
    refresh.daily_energy_refresh(spark, base, path)
    assert VersionedTable(spark, path).version == version
