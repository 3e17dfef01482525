"""Settlement jobs: what each site owes for which meter, region and price, and how readings compare."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions.text import casefold, norm_code, strip_ws
from tablekit.functions.time import micros_between, month_label, trunc_hour
from tablekit.operators.joins import interval_table
from tablekit.operators.timejoins import asof_join, overlap_join, settled_periods
from tablekit.plans.common import SITE_REGION_SQL, USABLE_MESSAGES_SQL, messages, with_region
from tablekit.plans.sites import SITES_HISTORY_SQL, sites_history
from tablekit.plans.tariffs import tariffs
from tablekit.plans.workbooks import WORKBOOK_READINGS_SQL, readings
from tablekit.sources.tables import read_table, write_table
from tablekit.sources.workbooks import UNIT_TO_KWH

PEAK_GAP_HOURS = 240  # two peaks of a year lie at least this far apart


def workbook_device_check(spark: SparkSession, base: str) -> DataFrame:
    """Each workbook reading next to the same meter's own message nearest in time, however distant."""
    noted = readings(spark, base).where("read_at is not null and reading_kwh is not null and site_code != '' and meter != ''") \
        .select("file_id", "sheet", "row_num", "site_code", "meter", "read_at", "reading_kwh")
    sent = messages(spark, base).where("kwh is not null").select("site_code", "meter", "msg_id", "ts", "kwh")
    both = asof_join(noted, sent, ["site_code", "meter"], "read_at", "ts", "nearest", ["msg_id"], name="_sent")
    rows = both.select(*noted.columns, "_sent.msg_id", "_sent.ts", F.col("_sent.kwh").alias("device_kwh"))
    return rows.select("*", (F.abs(micros_between(F.col("ts"), F.col("read_at"))) / 1e6).alias("gap_s"),
                       F.when(F.col("device_kwh") > 0, F.col("reading_kwh") / F.col("device_kwh")).alias("ratio"))


def region_key(region):
    """Region names as compared across tables: trimmed, ignoring case."""
    return casefold(strip_ws(region))


def tariff_stretches(spark: SparkSession, base: str) -> DataFrame:
    """(region_key, tariff_id, price_per_kwh, valid_from, valid_to): each price until the next one."""
    keyed = tariffs(spark, base).withColumn("region_key", region_key(F.col("region"))).drop("region")
    return interval_table(keyed, "region_key", "valid_from", tiebreak="tariff_id")


def site_price_periods(spark: SparkSession, base: str) -> DataFrame:
    """Price list per site: each tariff of its region, through every change of region and price."""
    versions = sites_history(spark, base).where("not is_deleted and region is not null") \
        .select("site_id", "version", "valid_from", "valid_to", region_key(F.col("region")).alias("region_key"))
    both = overlap_join(versions, tariff_stretches(spark, base), ["region_key"], names=("site", "tariff"))
    return both.select("site.site_id", "site.version", "tariff.tariff_id", F.greatest("site.valid_from", "tariff.valid_from").alias("valid_from"),
                       F.least("site.valid_to", "tariff.valid_to").alias("valid_to"), "tariff.price_per_kwh")


def _in_force(rows: DataFrame, periods: DataFrame, by: list[str], name: str) -> DataFrame:
    """``rows`` with the period of ``periods``, which don't overlap, that holds their ts, or NULL."""
    ever = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    since = periods.withColumn("valid_from", F.coalesce("valid_from", ever))
    found = asof_join(rows, since, by, "ts", "valid_from", name=name)
    current = F.col(f"{name}.valid_to").isNull() | (F.col("ts") < F.col(f"{name}.valid_to"))
    return found.withColumn(name, F.when(current, F.col(name)))


def billed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each device reading in kWh with its site and price, or the ``reason`` why it can't be billed.

    A reported value is converted by the meter in place when it was taken, and priced for the region
    that its site had then."""
    factor = F.when(F.col("unit").isNull(), 1.0)
    for unit, kwh in UNIT_TO_KWH.items():
        factor = factor.when(casefold(strip_ws(F.col("unit"))) == unit, kwh)
    meters = read_table(spark, base, "meters").select(
        norm_code(F.col("site_code")).alias("site_code"), norm_code(F.col("meter")).alias("meter"), "meter_id", F.col("installed_at").alias("valid_from"),
        F.col("removed_at").alias("valid_to"), (F.coalesce("multiplier", F.lit(1.0)) * factor).alias("factor"))
    placed = settled_periods(meters, ["site_code", "meter"], F.struct("valid_from", "meter_id"))
    versions = sites_history(spark, base).where("not is_deleted").select(
        norm_code(F.col("site_code")).alias("site_code"), "site_id", region_key(F.col("region")).alias("region_key"), "valid_from", "valid_to")
    sites = settled_periods(versions, ["site_code"], -F.col("site_id"))
    sent = messages(spark, base).where("kwh is not null").select("msg_id", "site_code", "meter", "ts", "kwh")
    known = _in_force(_in_force(sent, placed, ["site_code", "meter"], "_meter"), sites, ["site_code"], "_site")
    prices = tariff_stretches(spark, base).select("region_key", "price_per_kwh", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    rows = known.select("*", "_site.region_key").join(
        prices.withColumnRenamed("region_key", "_key"), (F.col("region_key") == F.col("_key")) & (F.col("ts") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("ts") < F.col("_to"))), "left")
    reason = F.when(F.col("_meter").isNull(), "no meter").when(F.col("_meter.factor").isNull(), "unknown unit") \
        .when(F.col("_site").isNull(), "no site").when(F.col("price_per_kwh").isNull(), "no price")
    return rows.select("msg_id", "_site.site_id", "ts", (F.col("kwh") * F.col("_meter.factor")).alias("energy"), "price_per_kwh", reason.alias("reason"))


def _invoices(rows: DataFrame) -> DataFrame:
    return rows.where("reason is null").groupBy("site_id", month_label(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("energy").alias("kwh_total"), F.sum(F.col("energy") * F.col("price_per_kwh")).alias("cost_total"))


def site_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Monthly bill per site, from the readings that can be billed."""
    return _invoices(billed_readings(spark, base))


def run_site_invoices(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the invoices, and the readings that aren't billed with the reason, under ``out``."""
    paths = {name: os.path.join(out, name) for name in ("readings", "invoices", "unbilled")}
    write_table(billed_readings(spark, base), paths["readings"])
    rows = spark.read.parquet(paths["readings"])
    write_table(_invoices(rows), paths["invoices"])
    write_table(rows.where("reason is not null").select("msg_id", "reason"), paths["unbilled"])
    return paths


def network_peak_shares(spark: SparkSession, base: str, peaks: int = 3) -> DataFrame:
    """Each region's highest hours of a year, at least ten days apart, and every site's share in them."""
    sent = messages(spark, base).where("kwh is not null")
    by_site = with_region(spark, base, sent.groupBy("site_code", trunc_hour(F.col("ts")).alias("hour")).agg(F.sum("kwh").alias("site_kwh")))
    rest = by_site.groupBy("region", "hour").agg(F.sum("site_kwh").alias("region_kwh")).withColumn("year", F.year("hour"))
    chosen = None
    for peak in range(1, peaks + 1):  # at most one row per region and hour is left here
        best = rest.groupBy("region", "year").agg(F.max_by(F.struct("hour", "region_kwh"), F.struct(F.round("region_kwh", 6), -micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("hour")))).alias("_b")) \
            .select("region", "year", F.lit(peak).alias("peak"), "_b.*")
        chosen = best if chosen is None else chosen.unionAll(best)
        taken = best.select("region", "year", F.col("hour").alias("_taken"))
        rest = rest.join(taken, ["region", "year"]).where(F.abs(micros_between(F.col("_taken"), F.col("hour"))) >= PEAK_GAP_HOURS * 3_600_000_000).drop("_taken")
    return chosen.join(by_site, ["region", "hour"]).select(
        "region", "year", "peak", "site_code", "hour", "region_kwh", "site_kwh", F.when(F.col("region_kwh") > 0, F.col("site_kwh") / F.col("region_kwh")).alias("share"))


# Reference statements in DuckDB SQL.
WORKBOOK_DEVICE_CHECK_SQL = f"""
WITH r AS (SELECT file_id, sheet, row_num, site_code, meter, read_at, reading_kwh FROM ({WORKBOOK_READINGS_SQL})
           WHERE read_at IS NOT NULL AND reading_kwh IS NOT NULL AND site_code <> '' AND meter <> ''),
m AS (SELECT site_code, meter, ts, min(msg_id) AS msg_id, arg_min(kwh, msg_id) AS kwh FROM ({USABLE_MESSAGES_SQL}) WHERE kwh IS NOT NULL GROUP BY ALL),
b AS (SELECT r.*, m.msg_id AS m1, m.ts AS t1, m.kwh AS k1 FROM r ASOF LEFT JOIN m ON r.site_code = m.site_code AND r.meter = m.meter AND r.read_at >= m.ts),
f AS (SELECT b.*, m.msg_id AS m2, m.ts AS t2, m.kwh AS k2 FROM b ASOF LEFT JOIN m ON b.site_code = m.site_code AND b.meter = m.meter AND b.read_at <= m.ts),
c AS (SELECT *, t2 IS NULL OR (t1 IS NOT NULL AND read_at - t1 <= t2 - read_at) AS before FROM f)
SELECT file_id, sheet, row_num, site_code, meter, read_at, reading_kwh,
       CASE WHEN before THEN m1 ELSE m2 END AS msg_id, CASE WHEN before THEN t1 ELSE t2 END AS ts, CASE WHEN before THEN k1 ELSE k2 END AS device_kwh,
       abs(date_diff('microsecond', CASE WHEN before THEN t1 ELSE t2 END, read_at)) / 1e6 AS gap_s,
       CASE WHEN CASE WHEN before THEN k1 ELSE k2 END > 0 THEN reading_kwh / CASE WHEN before THEN k1 ELSE k2 END END AS ratio
FROM c"""

_TARIFF_STRETCHES_SQL = """SELECT *, lead(valid_from) OVER (PARTITION BY region_key ORDER BY valid_from) AS valid_to FROM (
  SELECT lower(trim(region)) AS region_key, valid_from, max(tariff_id) AS tariff_id, arg_max(price_per_kwh, tariff_id) AS price_per_kwh FROM tariffs GROUP BY ALL)"""

SITE_PRICE_PERIODS_SQL = f"""
WITH v AS (SELECT * FROM ({SITES_HISTORY_SQL}) WHERE NOT is_deleted), t AS ({_TARIFF_STRETCHES_SQL}),
j AS (SELECT v.site_id, v.version, t.tariff_id, greatest(v.valid_from, t.valid_from) AS valid_from, least(v.valid_to, t.valid_to) AS valid_to, t.price_per_kwh
      FROM v JOIN t ON lower(trim(v.region)) = t.region_key)
SELECT * FROM j WHERE valid_to IS NULL OR valid_from < valid_to"""

SITE_INVOICES_SQL = f"""
WITH m AS (SELECT msg_id, site_code, meter, ts, kwh FROM ({USABLE_MESSAGES_SQL}) WHERE kwh IS NOT NULL),
i AS (SELECT upper(trim(site_code)) AS site_code, upper(trim(meter)) AS meter, meter_id, installed_at, removed_at, coalesce(multiplier, 1) *
             CASE lower(trim(coalesce(unit, 'kwh'))) WHEN 'kwh' THEN 1 WHEN 'wh' THEN 0.001 WHEN 'mwh' THEN 1000 END AS factor FROM meters),
a AS (SELECT m.*, arg_max(coalesce(i.factor, -1), (i.installed_at, i.meter_id)) AS factor FROM m JOIN i
      ON m.site_code = i.site_code AND m.meter = i.meter AND m.ts >= i.installed_at AND (i.removed_at IS NULL OR m.ts < i.removed_at) GROUP BY ALL),
h AS (SELECT upper(trim(site_code)) AS site_code, site_id, lower(trim(region)) AS region_key, valid_from, valid_to FROM ({SITES_HISTORY_SQL}) WHERE NOT is_deleted),
s AS (SELECT a.msg_id, a.ts, a.kwh * a.factor AS energy, min(h.site_id) AS site_id, arg_min(coalesce(h.region_key, ''), h.site_id) AS region_key FROM a JOIN h
      ON a.site_code = h.site_code AND (h.valid_from IS NULL OR a.ts >= h.valid_from) AND (h.valid_to IS NULL OR a.ts < h.valid_to) WHERE a.factor >= 0 GROUP BY ALL),
t AS ({_TARIFF_STRETCHES_SQL})
SELECT site_id, strftime(ts, '%Y-%m') AS month, count(*) AS n_readings, sum(energy) AS kwh_total, sum(energy * price_per_kwh) AS cost_total
FROM s JOIN t ON s.region_key = t.region_key AND s.ts >= t.valid_from AND (t.valid_to IS NULL OR s.ts < t.valid_to) GROUP BY 1, 2"""

NETWORK_PEAK_SHARES_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (
  SELECT r.region, m.site_code, date_trunc('hour', m.ts) AS hour, sum(m.kwh) AS site_kwh FROM ({USABLE_MESSAGES_SQL}) m
  JOIN (SELECT site_code, arg_min(coalesce(region, ''), site_id) AS region FROM ({SITE_REGION_SQL}) GROUP BY 1) r ON m.site_code = r.site_code AND r.region <> ''
  WHERE m.kwh IS NOT NULL GROUP BY ALL),
h AS MATERIALIZED (SELECT region, year(hour) AS year, hour, sum(site_kwh) AS region_kwh FROM s GROUP BY ALL),
p AS (
  SELECT region, year, 1 AS peak, arg_max(hour, (round(region_kwh, 6), -epoch(hour))) AS hour, [arg_max(hour, (round(region_kwh, 6), -epoch(hour)))] AS taken FROM h GROUP BY region, year
  UNION ALL
  SELECT region, year, peak, hour, list_append(taken, hour) FROM (
    SELECT h.region, h.year, p.peak + 1 AS peak, arg_max(h.hour, (round(h.region_kwh, 6), -epoch(h.hour))) AS hour, p.taken
    FROM p JOIN h ON p.region = h.region AND p.year = h.year
    WHERE p.peak < 3 AND len(list_filter(p.taken, lambda x: abs(epoch(x) - epoch(h.hour)) < 864000)) = 0 GROUP BY h.region, h.year, p.peak, p.taken))
SELECT p.region, CAST(p.year AS INT) AS year, p.peak, s.site_code, p.hour, h.region_kwh, s.site_kwh, CASE WHEN h.region_kwh > 0 THEN s.site_kwh / h.region_kwh END AS share
FROM p JOIN h ON p.region = h.region AND p.hour = h.hour JOIN s ON p.region = s.region AND p.hour = s.hour"""
