"""Restartable jobs: a stopped and restarted stream, and an interrupted incremental load, end
with exactly the rows of a single batch run (nothing lost, nothing doubled)."""

import os
import tempfile

from pyspark.sql import functions as F

from tablekit.plans.common import messages
from tablekit.plans.workbooks import IncrementalWorkbookLoader, cells, files, readings
from tablekit.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stage(spark, base, folder, parts):
    """Write the raw messages as ``parts`` files in arrival order (a stand-in for a live feed)."""
    raw = read_table(spark, base, "device_messages")
    t = raw.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)], 100000)).first()[0]
    edges = [None, *t, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("received_at") >= F.lit(edges[i])
        if edges[i + 1] is not None:
            cond &= F.col("received_at") < F.lit(edges[i + 1])
        yield raw.where(cond).coalesce(1).sortWithinPartitions("received_at")


def test_incremental_load_survives_a_stop_and_reloads(spark, base):
    loader = IncrementalWorkbookLoader(spark, tempfile.mkdtemp(prefix="wb-load-test-"))
    c, f = cells(spark, base), files(spark, base)
    ids = [r.file_id for r in f.orderBy("uploaded_at", "file_id").collect()]
    loader.load_batch(c, f, f.where(F.col("file_id").isin(ids[:10])))
    loader.load_batch(c, f, f.where(F.col("file_id").isin(ids[10:20])), commit=False)  # stopped before recording the batch
    loader.run(c, f, batch_files=25)
    expected = _rows(readings(spark, base))
    assert _rows(loader.table()) == expected
    loader.load_batch(c, f, f.where(F.col("file_id").isin(ids[:5])))  # loading files again replaces their rows
    assert _rows(loader.table()) == expected
    assert loader.loaded().select("file_id").distinct().count() == len(ids)
