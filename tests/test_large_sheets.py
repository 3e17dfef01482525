"""A sheet that holds most cells is decoded by many tasks."""

import datetime
import re

import pytest

from tablekit.plans import custom, workbooks as jobs
from tablekit.sources import workbooks

CELLS = "file_id long, sheet string, row_num int, col_num int, cell_type string, raw string"


JOBS = [
    "orphan_site_codes",
    "site_code_set_compare",
    "meter_reading_gaps_by_source",
    "readings_consolidate",
    "workbook_current_readings",
    "workbook_reading_conflicts",
]


@pytest.fixture
def large(spark):
    """Tables count as too large to be sent to every task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _spread(df) -> bool:
    """Whether cells are always dealt out by their rows, too, and not by their sheet alone."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    keys = re.findall(r"Exchange\s*\nInput \[\d+\]: \[[^\n]*\braw#[^\n]*\]\s*\nArguments: hashpartitioning\(([^)]*)\)", plan)
    return bool(keys) and all("_block" in k or "row_num" in k for k in keys)


def test_rows_of_one_sheet_are_spread(spark, large, monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_PER_BLOCK", 10, raising=False)
    header = [(1, "Log", 3, c, "s", t) for c, t in enumerate(["Site", "Meter", "Reading"], 1)]
    rows = [(1, "Log", r, c, t, v) for r in range(4, 104) for c, t, v in [(1, "s", "s1"), (2, "s", "m1"), (3, "n", str(r))]]
    cells = spark.createDataFrame(header + rows, CELLS)
    found = workbooks.workbook_readings(cells, spark.createDataFrame([(1, 1900)], "file_id long, date_system int"))
    assert _spread(found)
    assert sorted((r.row_num, r.reading_kwh, r.site_code) for r in found.collect()) == [(r, float(r), "S1") for r in range(4, 104)]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_spread_the_rows_of_one_sheet(spark, large, tmp_path, name):
    at = datetime.datetime(2024, 1, 1)
    tables = {
        "sheet_cells": ([(1, "Log", 1, 1, "s", "Site"), (1, "Log", 2, 1, "s", "S1")], CELLS),
        "sheet_files": ([(1, at, 1900)], "file_id long, uploaded_at timestamp_ntz, date_system int"),
        "device_messages": ([(1, at, "D1", "{}")], "msg_id long, received_at timestamp_ntz, device_id string, payload string"),
        "export_lines": ([(1, 1, "site,meter")], "export_id long, line_no int, line string"),
        "sites": ([(1, "S1")], "site_id long, site_code string"),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{table}.parquet")
    job = getattr(custom if name == "readings_consolidate" else jobs, name)
    assert _spread(job(spark, str(tmp_path)))
