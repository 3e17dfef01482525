"""Reports over the usable device messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.text import norm_code
from tablekit.functions.time import micros_between
from tablekit.functions.time import trunc_hour
from tablekit.functions.time import month_label
from tablekit.operators.aggregates import moments
from tablekit.operators.cleaning import clip
from tablekit.operators.joins import filter_by_keys
from tablekit.operators.ordering import sort_slice, top_k
from tablekit.operators.quantiles import exact_quantiles, observed_quantiles
from tablekit.plans.common import (
    MESSAGES_WITH_REGION_SQL, USABLE_MESSAGES_SQL, messages, messages_with_region, raw_messages, with_region,
)
from tablekit.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]


def device_message_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Flat typed table of usable device messages, one row per msg_id."""
    return messages(spark, base)


def energy_moments_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Spread and shape of reading sizes per region."""
    return moments(messages_with_region(spark, base), "kwh", ["region"])


def site_energy_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of reading size per site."""
    return exact_quantiles(messages(spark, base), "kwh", QUANTILES, ["site_code"], ["q50", "q90", "q99"])


def site_energy_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Median and upper percentiles per site as observed values, without interpolation."""
    return observed_quantiles(messages(spark, base), "kwh", QUANTILES, ["site_code"], ["q50", "q90", "q99"])


def month_close_restatement(spark: SparkSession, base: str) -> DataFrame:
    """Energy that reached a site's month only after the month had ended, for months with any."""
    m = messages(spark, base).where(F.col("kwh").isNotNull()).withColumn("month", month_label(F.col("ts")))
    late = month_label(F.col("received_at")) > F.col("month")
    kwh = lambda which: F.coalesce(F.sum(F.when(which, F.col("kwh"))), F.lit(0.0))
    sums = m.groupBy("site_code", "month").agg(
        kwh(~late).alias("closed_kwh"), kwh(late).alias("late_kwh"), F.sum("kwh").alias("final_kwh"), F.count_if(late).alias("n_late"))
    return sums.where("n_late > 0").withColumn("late_share", F.when(F.col("final_kwh") > 0, F.col("late_kwh") / F.col("final_kwh")))


def site_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct meters, devices and active days per site."""
    # Meters, devices and active days per site are bounded by the installation and the period, so
    # per-site sets are small; one pass with map-side partial sets replaces three distinct counts.
    return messages(spark, base).groupBy("site_code").agg(
        F.size(F.collect_set("meter")).cast("long").alias("n_meters"),
        F.size(F.collect_set("device_id")).cast("long").alias("n_devices"),
        F.size(F.collect_set(F.to_date("ts"))).cast("long").alias("n_days"))


def distinct_devices_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct devices and message ids per arrival day, estimated with HyperLogLog sketches of
    2^14 registers (under 1 % standard error; small counts come out nearly exact)."""
    raw = raw_messages(spark, base).select(F.to_date("received_at").alias("day"), "device_id", "msg_id")
    count = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)), F.lit(0))
    return raw.groupBy("day").agg(count("device_id").alias("approx_devices"), count("msg_id").alias("approx_msgs"))


def last_reading_per_meter(spark: SparkSession, base: str) -> DataFrame:
    """First and latest non-missing reading of each meter, and when its largest reading was."""
    m = messages(spark, base).where(F.col("kwh").isNotNull())
    order = F.struct("ts", "msg_id")
    agg = m.groupBy("site_code", "meter").agg(
        F.min_by(F.struct("ts", "kwh"), order).alias("_first"),
        F.max_by(F.struct("ts", "kwh"), order).alias("_last"),
        F.min_by(F.col("ts"), F.struct(-F.col("kwh"), F.col("ts"), F.col("msg_id"))).alias("max_kwh_ts"))
    return agg.select("site_code", "meter", F.col("_first.ts").alias("first_ts"), F.col("_first.kwh").alias("first_kwh"),
                      F.col("_last.ts").alias("last_ts"), F.col("_last.kwh").alias("last_kwh"), "max_kwh_ts")


def site_share_of_region(spark: SparkSession, base: str) -> DataFrame:
    """Each site's share of its region's energy and its z-score among the region's sites."""
    energy = messages(spark, base).groupBy("site_code").agg(F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("site_kwh"))
    site = with_region(spark, base, energy)
    region = site.groupBy("region").agg(F.sum("site_kwh").alias("_total"), F.avg("site_kwh").alias("_mean"),
                                         F.stddev_samp("site_kwh").alias("_std"))
    j = site.join(region, "region")
    return j.select("site_code", "region", "site_kwh",
                    F.when(F.col("_total") != 0, F.col("site_kwh") / F.col("_total")).alias("share"),
                    F.when(F.col("_std") != 0, (F.col("site_kwh") - F.col("_mean")) / F.col("_std")).alias("zscore"))


def busy_meter_messages(spark: SparkSession, base: str, threshold: int = 500) -> DataFrame:
    """Messages of meters with more than ``threshold`` messages."""
    m = messages(spark, base)
    busy = m.groupBy("site_code", "meter").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
    return filter_by_keys(m, busy, ["site_code", "meter"]) \
        .select("msg_id", "site_code", "meter", "ts", "kwh")


def monthly_energy_xy(msgs: DataFrame) -> DataFrame:
    """Monthly energy per site with x = months since 2023-01."""
    x = (F.year("ts") - 2023) * 12 + F.month("ts") - 1
    monthly = msgs.groupBy("site_code", x.alias("_x")).agg(F.sum("kwh").alias("y"))
    return monthly.select("site_code", F.col("_x").cast("double").alias("x"), "y")


def site_energy_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares linear trend of each site's monthly energy (sites with 3+ months)."""
    xy = monthly_energy_xy(messages(spark, base)).where(F.col("y").isNotNull())
    agg = xy.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_months"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.where(F.col("n_months") >= 3).select(
        "site_code", "n_months", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"))


def message_time_parts(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts of each reading time."""
    ts = F.col("ts")
    return messages(spark, base).select(
        "msg_id", F.year(ts).alias("year"), F.quarter(ts).alias("quarter"), F.weekofyear(ts).alias("iso_week"),
        F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"), F.last_day(ts).alias("month_end"),
        month_label(ts).alias("month_label"))


def kwh_clip_bounds(spark: SparkSession, base: str, lo: float = 0.0, hi: float = 50.0) -> DataFrame:
    """Reading sizes bounded to [lo, hi]; missing stays missing."""
    k = F.col("kwh")
    return messages(spark, base).select("msg_id", "kwh", clip(k, lo, hi).alias("kwh_clipped"),
                                        F.when(k.isNotNull(), (k < lo) | (k > hi)).alias("clipped"))


def message_lag_profile(spark: SparkSession, base: str, late_after_s: int = 7200) -> DataFrame:
    """Daily arrival delay profile: count, exact median and maximum lag, share over two hours late."""
    m = messages(spark, base).withColumn("day", F.to_date("ts"))
    stats = m.groupBy("day").agg(F.count(F.lit(1)).alias("n_msgs"), F.max("lag_s").alias("max_lag_s"),
                                 F.avg((F.col("lag_s") > late_after_s).cast("double")).alias("late_share"))
    med = exact_quantiles(m.withColumn("_lag", F.col("lag_s").cast("double")), "_lag", [0.5], ["day"],
                          ["median_lag_s"], count_name=None)
    return stats.join(med, "day", "left").select("day", "n_msgs", "median_lag_s", "max_lag_s", "late_share")


def monthly_site_energy(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy and message counts per site."""
    return messages(spark, base).groupBy("site_code", month_label(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_msgs"), F.count_if(F.col("kwh").isNull()).alias("n_missing"),
        F.sum("kwh").alias("kwh_total"))


def top_sites_by_energy(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most metered energy (ties by site_code)."""
    totals = messages(spark, base).groupBy("site_code").agg(F.sum("kwh").alias("kwh_total")) \
        .where(F.col("kwh_total").isNotNull())
    top = top_k(totals, k, [F.col("kwh_total").desc(), F.col("site_code").asc()], ties=False)
    return top.select(F.col("rank").cast("int"), "site_code", "kwh_total")


def latest_messages_page(spark: SparkSession, base: str, page: int = 2, size: int = 50) -> DataFrame:
    """Page ``page`` of raw messages, newest first (ties by msg_id, then payload)."""
    order = [F.col("received_at").desc(), F.col("msg_id").asc(), F.col("payload").asc()]
    page_rows = sort_slice(raw_messages(spark, base), order, (page - 1) * size, size)
    return page_rows.select("position", "msg_id", "received_at", "device_id", "payload")


def duplicate_message_report(spark: SparkSession, base: str) -> DataFrame:
    """Message ids delivered more than once, with copy counts and arrival spread."""
    return raw_messages(spark, base).groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_copies"), F.count_distinct("received_at").alias("n_distinct_arrivals"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        (F.min("payload") == F.max("payload")).alias("same_payload")).where(F.col("n_copies") > 1)


def sites_without_messages(spark: SparkSession, base: str) -> DataFrame:
    """Sites whose code matches no usable message."""
    codes = messages(spark, base).select("site_code").distinct()
    sites = read_table(spark, base, "sites", ["site_id", "site_code", "region"])
    return sites.join(codes, norm_code(sites["site_code"]) == codes["site_code"], "left_anti")


def firmware_versions(spark: SparkSession, base: str) -> DataFrame:
    """Firmware versions found in raw payload text, with distinct message and device counts."""
    raw = raw_messages(spark, base)
    found = F.regexp_extract(F.col("payload"), r'"fw":"([0-9]+\.[0-9]+\.[0-9]+)"', 1)
    return raw.select(F.when(found != "", found).alias("version"), "msg_id", "device_id").groupBy("version").agg(
        F.count_distinct("msg_id").alias("n_msgs"), F.count_distinct("device_id").alias("n_devices"))


def message_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Hours without any reading between each meter's first and last reading.

    Works on the per-meter hourly presence table (at most one row per meter and hour of the
    period), so a busy meter contributes a bounded series to its window.
    """
    hours = messages(spark, base).select("site_code", "meter", trunc_hour(F.col("ts")).alias("hour")).distinct()
    w = Window.partitionBy("site_code", "meter").orderBy("hour")
    gaps = hours.withColumn("_gap", F.floor(micros_between(F.lag("hour").over(w), F.col("hour")) / F.lit(3_600_000_000)).cast("long") - 1)
    agg = gaps.groupBy("site_code", "meter").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("n_hours_present"), F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_hours"))
    span = F.floor(micros_between(F.col("first_hour"), F.col("last_hour")) / F.lit(3_600_000_000)).cast("long") + 1
    return agg.select("site_code", "meter", "first_hour", "last_hour", "n_hours_present",
                      (span - F.col("n_hours_present")).alias("n_hours_missing"),
                      F.col("longest_gap_hours").cast("long").alias("longest_gap_hours"))


# Reference statements in DuckDB SQL over the raw tables, one per report above.
_M = f"WITH m AS ({USABLE_MESSAGES_SQL})"
_MR = f"WITH mr AS ({MESSAGES_WITH_REGION_SQL})"

ENERGY_MOMENTS_BY_REGION_SQL = f"""{_MR}
SELECT region, count(kwh) AS n, avg(kwh) AS mean, var_samp(kwh) AS var, stddev_samp(kwh) AS std,
       stddev_samp(kwh) / sqrt(count(kwh)) AS sem, skewness(kwh) AS skew, kurtosis(kwh) AS kurtosis
FROM mr GROUP BY region"""

SITE_ENERGY_QUANTILES_SQL = f"""{_M}
SELECT site_code, count(kwh) AS n, quantile_cont(kwh, 0.5) AS q50, quantile_cont(kwh, 0.9) AS q90,
       quantile_cont(kwh, 0.99) AS q99
FROM m WHERE kwh IS NOT NULL GROUP BY site_code"""

SITE_DISTINCT_COUNTS_SQL = f"""{_M}
SELECT site_code, count(DISTINCT meter) AS n_meters, count(DISTINCT device_id) AS n_devices,
       count(DISTINCT CAST(ts AS DATE)) AS n_days
FROM m GROUP BY site_code"""

LAST_READING_PER_METER_SQL = f"""{_M}
SELECT site_code, meter, arg_min(ts, (ts, msg_id)) AS first_ts, arg_min(kwh, (ts, msg_id)) AS first_kwh,
       arg_max(ts, (ts, msg_id)) AS last_ts, arg_max(kwh, (ts, msg_id)) AS last_kwh,
       arg_min(ts, (-kwh, ts, msg_id)) AS max_kwh_ts
FROM m WHERE kwh IS NOT NULL GROUP BY site_code, meter"""

SITE_SHARE_OF_REGION_SQL = f"""{_MR}, s AS (
  SELECT site_code, region, coalesce(sum(kwh), 0) AS site_kwh FROM mr GROUP BY site_code, region
), r AS (
  SELECT region, sum(site_kwh) AS total, avg(site_kwh) AS mean, stddev_samp(site_kwh) AS std FROM s GROUP BY region
)
SELECT site_code, region, site_kwh, CASE WHEN total <> 0 THEN site_kwh / total END AS share,
       CASE WHEN std <> 0 THEN (site_kwh - mean) / std END AS zscore
FROM s JOIN r USING (region)"""

BUSY_METER_MESSAGES_SQL = f"""{_M}
SELECT msg_id, site_code, meter, ts, kwh FROM m
WHERE (site_code, meter) IN (SELECT (site_code, meter) FROM m GROUP BY site_code, meter HAVING count(*) > 500)"""

SITE_ENERGY_TREND_SQL = f"""{_M}, xy AS (
  SELECT site_code, CAST((year(date_trunc('month', ts)) - 2023) * 12 + month(ts) - 1 AS DOUBLE) AS x, sum(kwh) AS y
  FROM m GROUP BY site_code, date_trunc('month', ts), year(ts), month(ts)
)
SELECT site_code, count(*) AS n_months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM xy WHERE y IS NOT NULL GROUP BY site_code HAVING count(*) >= 3"""

MESSAGE_TIME_PARTS_SQL = f"""{_M}
SELECT msg_id, CAST(year(ts) AS INT) AS year, CAST(quarter(ts) AS INT) AS quarter,
       CAST(weekofyear(ts) AS INT) AS iso_week, CAST(isodow(ts) - 1 AS INT) AS weekday,
       CAST(hour(ts) AS INT) AS hour, last_day(ts) AS month_end, strftime(ts, '%Y-%m') AS month_label
FROM m"""

KWH_CLIP_BOUNDS_SQL = f"""{_M}
SELECT msg_id, kwh, CASE WHEN kwh < 0 THEN 0.0 WHEN kwh > 50 THEN 50.0 ELSE kwh END AS kwh_clipped,
       CASE WHEN kwh IS NOT NULL THEN kwh < 0 OR kwh > 50 END AS clipped
FROM m"""

MESSAGE_LAG_PROFILE_SQL = f"""{_M}
SELECT CAST(ts AS DATE) AS day, count(*) AS n_msgs, quantile_cont(lag_s, 0.5) AS median_lag_s,
       max(lag_s) AS max_lag_s, avg(CASE WHEN lag_s > 7200 THEN 1.0 ELSE 0.0 END) AS late_share
FROM m GROUP BY CAST(ts AS DATE)"""

MONTHLY_SITE_ENERGY_SQL = f"""{_M}
SELECT site_code, strftime(ts, '%Y-%m') AS month, count(*) AS n_msgs, count(*) - count(kwh) AS n_missing,
       sum(kwh) AS kwh_total
FROM m GROUP BY site_code, strftime(ts, '%Y-%m')"""

TOP_SITES_BY_ENERGY_SQL = f"""{_M}, t AS (
  SELECT site_code, sum(kwh) AS kwh_total FROM m GROUP BY site_code HAVING sum(kwh) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY kwh_total DESC, site_code) AS INT) AS rank, site_code, kwh_total
FROM t ORDER BY kwh_total DESC, site_code LIMIT 10"""

LATEST_MESSAGES_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY received_at DESC, msg_id, payload) AS INT) AS position,
         msg_id, received_at, device_id, payload
  FROM device_messages) WHERE position BETWEEN 51 AND 100"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT msg_id, count(*) AS n_copies, count(DISTINCT received_at) AS n_distinct_arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT payload) = 1 AS same_payload
FROM device_messages GROUP BY msg_id HAVING count(*) > 1"""

SITES_WITHOUT_MESSAGES_SQL = f"""{_M}
SELECT site_id, site_code, region FROM sites
WHERE upper(trim(site_code)) NOT IN (SELECT site_code FROM m)"""

FIRMWARE_VERSIONS_SQL = r"""
SELECT nullif(regexp_extract(payload, '"fw":"([0-9]+\.[0-9]+\.[0-9]+)"', 1), '') AS version,
       count(DISTINCT msg_id) AS n_msgs, count(DISTINCT device_id) AS n_devices
FROM device_messages GROUP BY 1"""

MESSAGE_COVERAGE_GAPS_SQL = f"""{_M}, h AS (
  SELECT DISTINCT site_code, meter, date_trunc('hour', ts) AS hour FROM m
), g AS (
  SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY site_code, meter ORDER BY hour), hour) - 1 AS gap FROM h
)
SELECT site_code, meter, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS n_hours_present,
       date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS n_hours_missing,
       coalesce(max(gap), 0) AS longest_gap_hours
FROM g GROUP BY site_code, meter"""

DEVICE_MESSAGE_INGEST_SQL = USABLE_MESSAGES_SQL

MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH m AS (SELECT *, date_trunc('month', ts) AS start FROM ({USABLE_MESSAGES_SQL}) WHERE kwh IS NOT NULL),
l AS (SELECT *, received_at >= start + INTERVAL 1 MONTH AS late FROM m)
SELECT site_code, strftime(start, '%Y-%m') AS month, coalesce(sum(kwh) FILTER (WHERE NOT late), 0) AS closed_kwh,
       sum(kwh) FILTER (WHERE late) AS late_kwh, sum(kwh) AS final_kwh, count(*) FILTER (WHERE late) AS n_late,
       CASE WHEN sum(kwh) > 0 THEN sum(kwh) FILTER (WHERE late) / sum(kwh) END AS late_share
FROM l GROUP BY site_code, start HAVING count(*) FILTER (WHERE late) > 0"""
