"""Tables that are kept current: each run applies what is new, and a stop at any point does no harm."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions.time import month_label
from tablekit.plans import sites as site_jobs
from tablekit.plans.common import USABLE_MESSAGES_SQL, raw_messages
from tablekit.plans.exports import export_lines
from tablekit.plans.sites import CHANGED_COLUMNS, SITE_COLUMNS, distinct_changes, sites, sites_history, winning_changes
from tablekit.session import new_work_dir
from tablekit.sources.exports import bad_export_lines, good_export_rows
from tablekit.sources.messages import flat_messages, quarantined_messages
from tablekit.sources.versioned import VersionedTable


def start_sites(table: VersionedTable, sites: DataFrame) -> None:
    """First version of the sites table, before any change."""
    none = [F.lit(None).cast("timestamp_ntz").alias("_changed_at"), F.lit(None).cast("long").alias("_change_id"), F.lit(False).alias("_deleted")]
    table.replace(sites.select(*SITE_COLUMNS, *none), {"change_id": None})


def apply_site_changes(table: VersionedTable, changes: DataFrame) -> None:
    """Merge the ``changes`` that ``table`` hasn't seen into it, as its next version.

    The table keeps the highest change_id applied, so a rerun applies nothing twice.  Each site keeps
    the time of its last change, and deleted sites stay as hidden rows: a change that is delivered
    late never undoes a newer one.
    """
    last = table.state["change_id"]
    fresh = changes if last is None else changes.where(F.col("change_id") > last)
    highest = fresh.agg(F.max("change_id")).first()[0]
    if highest is None:
        return
    new = winning_changes(fresh).select("site_id", F.struct("op", "changed_at", "change_id", *CHANGED_COLUMNS).alias("_new"))
    both = table.read().join(new, "site_id", "full")
    newer = F.col("_new").isNotNull() & (F.col("_change_id").isNull() | (F.struct("_new.changed_at", "_new.change_id") > F.struct("_changed_at", "_change_id")))
    pick = lambda there, here: F.when(newer, F.col(f"_new.{there}")).otherwise(F.col(here)).alias(here)
    merged = both.select("site_id", *[pick(c, c) if c in CHANGED_COLUMNS else F.col(c) for c in SITE_COLUMNS[1:]],
                         pick("changed_at", "_changed_at"), pick("change_id", "_change_id"),
                         F.when(newer, F.col("_new.op") == "D").otherwise(F.col("_deleted")).alias("_deleted"))
    table.replace(merged, {"change_id": highest})


def current_sites(table: VersionedTable) -> DataFrame:
    """The sites table with all changes applied so far."""
    return table.read().where("not _deleted").select(*SITE_COLUMNS)


def sites_upsert(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The sites table after merging the change feed, kept under ``path`` (by default a new work folder)."""
    table = VersionedTable(spark, path or new_work_dir(spark, "sites"))
    if not table.version:
        start_sites(table, sites(spark, base))
    apply_site_changes(table, distinct_changes(spark, base))
    return current_sites(table)


def _publish(spark: SparkSession, out: str, tables: dict[str, DataFrame]) -> dict[str, VersionedTable]:
    """Replace each table under ``out``, where readers see the old rows or the new ones."""
    published = {name: VersionedTable(spark, f"{out}/{name}") for name in tables}
    for name, rows in tables.items():
        published[name].replace(rows, {})
    return published


def run_message_ingest(spark: SparkSession, base: str, out: str) -> dict[str, VersionedTable]:
    """Write the typed device messages, and the broken payloads with the reason."""
    raw = raw_messages(spark, base)
    return _publish(spark, out, {"messages": flat_messages(raw), "quarantine": quarantined_messages(raw)})


def run_export_ingest(spark: SparkSession, base: str, out: str) -> dict[str, VersionedTable]:
    """Write the typed rows of the billing exports, and the malformed lines."""
    lines = export_lines(spark, base)
    return _publish(spark, out, {"exports": good_export_rows(lines), "quarantine": bad_export_lines(lines)})


def run_site_history(spark: SparkSession, base: str, out: str) -> dict[str, VersionedTable]:
    """Write the versioned site history."""
    return _publish(spark, out, {"site_history": sites_history(spark, base)})


DAILY_SCHEMA = "site_code string, day date, kwh_total double, n_msgs long, first_batch string, last_batch string, n_batches long"


def add_daily_energy(table: VersionedTable, raw: DataFrame, batch: str) -> None:
    """Add the device messages ``raw`` that arrived in month ``batch`` to the table of daily energy.

    Only months with new messages are written anew.  Message ids of earlier batches are kept beside the
    table, so a message delivered again changes nothing; neither does a batch that was applied before.
    Batches come in order of time.
    """
    ids = table.state.get("ids", {})
    if batch in ids:
        return
    spark = raw.sparkSession
    place = f"{table.path}/ids/{uuid.uuid4().hex}"
    usable = flat_messages(raw).select("msg_id", "site_code", "ts", "kwh")
    if ids:
        usable = usable.join(spark.read.parquet(*ids.values()).select("msg_id"), "msg_id", "left_anti")
    usable.write.parquet(place)
    day = F.to_date("ts")
    fresh = spark.read.parquet(place).where("kwh is not null").groupBy("site_code", day.alias("day")).agg(F.sum("kwh").alias("kwh_total"), F.count(F.lit(1)).alias("n_msgs")) \
        .select("*", F.lit(batch).alias("first_batch"), F.lit(batch).alias("last_batch"), F.lit(1).cast("long").alias("n_batches"), month_label(F.col("day")).alias("month"))
    if table.version:
        touched = [r.month for r in fresh.select("month").distinct().collect()]
        fresh = fresh.unionByName(table.read(touched))
    merged = fresh.groupBy("site_code", "day", "month").agg(F.sum("kwh_total").alias("kwh_total"), F.sum("n_msgs").alias("n_msgs"), F.min("first_batch").alias("first_batch"),
                                                            F.max("last_batch").alias("last_batch"), F.sum("n_batches").alias("n_batches"))
    table.replace(merged, {"ids": ids | {batch: place}}, by="month")


def daily_energy_refresh(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Daily energy per site, brought up to date month by month as messages arrived.

    With the ``path`` of an earlier run, only months that it hasn't applied are read."""
    table = VersionedTable(spark, path or new_work_dir(spark, "daily-energy"))
    raw = raw_messages(spark, base)
    month = F.date_format(F.trunc(F.to_date("received_at"), "month"), "yyyy-MM-dd")
    for (start,) in raw.select(month.alias("start")).where("start is not null").distinct().orderBy("start").collect():
        first = F.lit(start).cast("timestamp_ntz")
        add_daily_energy(table, raw.where((F.col("received_at") >= first) & (F.col("received_at") < F.add_months(F.lit(start).cast("date"), 1).cast("timestamp_ntz"))), start[:7])
    if not table.version:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return table.read().select(*spark.createDataFrame([], DAILY_SCHEMA).columns)


# Reference statements in DuckDB SQL.
SITES_UPSERT_SQL = site_jobs.SITES_UPSERT_SQL

DAILY_ENERGY_REFRESH_SQL = f"""
WITH m AS (SELECT *, strftime(received_at, '%Y-%m') AS batch FROM ({USABLE_MESSAGES_SQL}) WHERE kwh IS NOT NULL)
SELECT site_code, CAST(ts AS DATE) AS day, sum(kwh) AS kwh_total, count(*) AS n_msgs, min(batch) AS first_batch, max(batch) AS last_batch, count(DISTINCT batch) AS n_batches
FROM m GROUP BY 1, 2"""
