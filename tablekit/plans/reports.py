"""Reports for energy purchasing and settlement: forecast, growth index, savings, readings at site changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.text import norm_code
from tablekit.operators.windows import ntz_micros
from tablekit.plans.common import MESSAGES_WITH_REGION_SQL, USABLE_MESSAGES_SQL, messages, tariff_regions, with_region
from tablekit.plans.series import DEGREE_DAY_ENERGY_SQL, degree_day_energy
from tablekit.plans.sites import distinct_changes
from tablekit.sources.tables import read_table

SALTS = 16  # parts that each site's messages are spread over while they meet the site's changes


def _regions(spark: SparkSession, base: str) -> DataFrame:
    return tariff_regions(spark, base).where(F.col("region_name").isNotNull()).select(F.col("region_name").alias("region")).distinct()


def weekly_energy_forecast(spark: SparkSession, base: str, start: str = "2024-12-30", weeks: int = 13) -> DataFrame:
    """Weekly energy per region for the ``weeks`` from Monday ``start``, for energy purchasing.

    The same week a year (52 weeks) earlier, times the growth of the last ``weeks`` before
    ``start`` over the same weeks a year earlier.  Growth is NULL without earlier energy.
    """
    first = F.to_date(F.lit(start))
    day = F.to_date("ts")
    site_weeks = messages(spark, base).where(F.col("kwh").isNotNull() & (day < first)).groupBy(
        "site_code", F.next_day(F.date_sub(day, 7), "MON").alias("week")).agg(F.sum("kwh").alias("kwh"))
    energy = with_region(spark, base, site_weeks).groupBy("region", "week").agg(F.sum("kwh").alias("kwh"))
    latest = F.col("week") >= F.date_sub(first, 7 * weeks)
    earlier = (F.col("week") >= F.date_sub(first, 7 * (52 + weeks))) & (F.col("week") < F.date_sub(first, 364))
    sums = energy.groupBy("region").agg(F.coalesce(F.sum(F.when(latest, F.col("kwh"))), F.lit(0.0)).alias("_latest"),
                                        F.sum(F.when(earlier, F.col("kwh"))).alias("_earlier"))
    growth = sums.select("region", F.when(F.col("_earlier") > 0, F.col("_latest") / F.col("_earlier")).alias("growth"))
    coming = _regions(spark, base).withColumn(
        "week", F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.date_add(first, i * 7))))
    year_ago = energy.select("region", F.date_add("week", 364).alias("week"), "kwh")
    return coming.join(year_ago, ["region", "week"], "left").join(growth, "region", "left").select(
        "region", "week", F.coalesce("kwh", F.lit(0.0)).alias("base_kwh"), "growth",
        (F.coalesce("kwh", F.lit(0.0)) * F.col("growth")).alias("forecast_kwh"))


def region_like_for_like_index(spark: SparkSession, base: str, first_year: int = 2023, years: int = 2) -> DataFrame:
    """Monthly energy index per region (first month 100) over sites that report in both of two
    neighbouring months, so that new, closed and silent sites don't distort it; with its lowest
    value and the standard deviation of its growth so far."""
    start, end = first_year * 12, (first_year + years) * 12
    number = F.year("ts") * 12 + F.month("ts") - 1
    site_months = messages(spark, base).where(F.col("kwh").isNotNull() & number.between(start, end - 1)).groupBy(
        "site_code", number.alias("m")).agg(F.sum("kwh").alias("kwh"))
    by_site = Window.partitionBy("site_code").orderBy("m")
    both = site_months.select("site_code", "m", "kwh", F.lag("m").over(by_site).alias("_m"), F.lag("kwh").over(by_site).alias("_kwh")) \
        .where(F.col("_m") == F.col("m") - 1)
    growth = with_region(spark, base, both).groupBy("region", "m").agg(
        F.count(F.lit(1)).alias("n_sites"), F.when(F.sum("_kwh") > 0, F.sum("kwh") / F.sum("_kwh")).alias("growth"))
    months = _regions(spark, base).withColumn("m", F.explode(F.sequence(F.lit(start), F.lit(end - 1))))
    so_far = Window.partitionBy("region").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    index = months.join(growth, ["region", "m"], "left").withColumn(
        "chain_index", 100 * F.product(F.coalesce("growth", F.lit(1.0))).over(so_far))
    return index.select(
        "region", F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("month"),
        F.coalesce("n_sites", F.lit(0)).cast("long").alias("n_sites"), "growth", "chain_index",
        F.min("chain_index").over(so_far).alias("low_index"), F.stddev_samp("growth").over(so_far).alias("volatility"))


def weather_adjusted_savings(spark: SparkSession, base: str, base_year: int = 2023, year: int = 2024) -> DataFrame:
    """Energy each site saved in ``year`` against what its response to cold in ``base_year`` predicts.

    A line through the base year's months (mean degree days, energy) gives the expectation; it
    needs three months that aren't all equally cold.  Negative savings mean that more was used.
    """
    months = degree_day_energy(spark, base).where(F.col("hdd").isNotNull()).select(
        "site_code", F.substring("month", 1, 4).cast("int").alias("_year"), (F.col("hdd") / F.col("n_temp_days")).alias("x"),
        F.col("kwh_total").alias("y")).where(F.col("_year").isin(base_year, year))
    old, new = F.col("_year") == base_year, F.col("_year") == year
    old_x, old_y = F.when(old, F.col("x")), F.when(old, F.col("y"))
    sums = months.groupBy("site_code").agg(
        F.count_if(old).alias("n_base"), F.count_if(new).alias("n_report"), F.min(old_x).alias("_min"), F.max(old_x).alias("_max"),
        F.regr_slope(old_y, old_x).alias("_slope"), F.avg(old_x).alias("_x"), F.avg(old_y).alias("_y"),
        F.sum(F.when(new, F.col("x"))).alias("_new_x"), F.sum(F.when(new, F.col("y"))).alias("actual_kwh"))
    fitted = sums.withColumn("slope", F.when((F.col("n_base") >= 3) & (F.col("_min") < F.col("_max")), F.col("_slope"))) \
        .withColumn("intercept", F.col("_y") - F.col("slope") * F.col("_x")) \
        .withColumn("expected_kwh", F.col("n_report") * F.col("intercept") + F.col("slope") * F.col("_new_x"))
    saved = F.col("expected_kwh") - F.col("actual_kwh")
    return fitted.select("site_code", "n_base", "n_report", "slope", "intercept", "actual_kwh", "expected_kwh", saved.alias("saved_kwh"),
                         F.when(F.col("expected_kwh") > 0, saved / F.col("expected_kwh")).alias("saved_share"))


def site_handover_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each meter's last reading before and first reading from every change of its site, and the
    nearer of the two, to settle accounts at the change.

    A site's changes cut time into slots.  Messages are reduced to the first and last of each meter
    and slot, so only these few rows meet the changes themselves.
    """
    codes = read_table(spark, base, "sites", ["site_id", "site_code"]).groupBy("site_id").agg(F.min(norm_code(F.col("site_code"))).alias("_code"))
    changes = distinct_changes(spark, base).join(codes, "site_id", "left").select(
        "change_id", "changed_at", F.coalesce("_code", norm_code(F.col("site_code"))).alias("site_code"))
    times = changes.groupBy("site_code").agg(F.array_sort(F.collect_set("changed_at")).alias("_times"))
    slot = lambda at: F.size(F.filter("_times", lambda t: t <= at))

    salted = times.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    readings = messages(spark, base).where(F.col("kwh").isNotNull()).withColumn("_salt", F.pmod("msg_id", F.lit(SALTS)).cast("int"))
    reading = F.struct("ts", "msg_id", "kwh")
    ends = readings.join(salted, ["site_code", "_salt"]).groupBy("site_code", "meter", slot(F.col("ts")).alias("slot")).agg(
        F.min(reading).alias("first"), F.max(reading).alias("last"))
    meters = ends.groupBy("site_code", "meter").agg(F.collect_list(F.struct("slot", "first", "last")).alias("_slots"))

    placed = changes.join(times, "site_code", "left").withColumn("_slot", slot(F.col("changed_at"))).drop("_times")
    found = placed.join(meters, "site_code", "left").select(
        "change_id", "meter", "site_code", "changed_at",
        F.array_max(F.transform(F.filter("_slots", lambda s: s["slot"] < F.col("_slot")), lambda s: s["last"])).alias("b"),
        F.array_min(F.transform(F.filter("_slots", lambda s: s["slot"] >= F.col("_slot")), lambda s: s["first"])).alias("a"))
    at = ntz_micros(F.col("changed_at"))
    since, until = at - ntz_micros(F.col("b.ts")), ntz_micros(F.col("a.ts")) - at
    return found.select(
        "change_id", "meter", "site_code", "changed_at",
        F.col("b.msg_id").alias("before_msg_id"), F.col("b.ts").alias("before_ts"), F.col("b.kwh").alias("before_kwh"),
        F.col("a.msg_id").alias("after_msg_id"), F.col("a.ts").alias("after_ts"), F.col("a.kwh").alias("after_kwh"),
        F.when(until.isNull() | (since <= until), F.col("b.msg_id")).otherwise(F.col("a.msg_id")).alias("nearest_msg_id"),
        (F.least(since, until) / 1e6).alias("gap_s"))


# Reference statements in DuckDB SQL.
WEEKLY_ENERGY_FORECAST_SQL = f"""WITH e AS (
  SELECT region, CAST(date_trunc('week', ts) AS DATE) AS week, sum(kwh) AS kwh FROM ({MESSAGES_WITH_REGION_SQL})
  WHERE kwh IS NOT NULL AND ts < DATE '2024-12-30' GROUP BY 1, 2),
g AS (SELECT region, coalesce(sum(kwh) FILTER (WHERE week >= DATE '2024-09-30'), 0) AS latest,
             sum(kwh) FILTER (WHERE week >= DATE '2023-10-02' AND week < DATE '2024-01-01') AS earlier FROM e GROUP BY 1),
w AS (SELECT region, CAST(d AS DATE) AS week FROM (SELECT DISTINCT region FROM tariffs WHERE region IS NOT NULL),
             unnest(generate_series(DATE '2024-12-30', DATE '2025-03-24', INTERVAL 7 DAY)) t(d))
SELECT w.region, w.week, coalesce(e.kwh, 0.0) AS base_kwh, CASE WHEN earlier > 0 THEN latest / earlier END AS growth,
       coalesce(e.kwh, 0.0) * CASE WHEN earlier > 0 THEN latest / earlier END AS forecast_kwh
FROM w LEFT JOIN e ON e.region = w.region AND e.week = w.week - 364 LEFT JOIN g ON g.region = w.region"""

REGION_LIKE_FOR_LIKE_INDEX_SQL = f"""WITH s AS (
  SELECT region, site_code, date_trunc('month', ts) AS m, sum(kwh) AS kwh FROM ({MESSAGES_WITH_REGION_SQL})
  WHERE kwh IS NOT NULL AND ts >= DATE '2023-01-01' AND ts < DATE '2025-01-01' GROUP BY 1, 2, 3),
g AS (SELECT b.region, b.m, count(*) AS n, CASE WHEN sum(a.kwh) > 0 THEN sum(b.kwh) / sum(a.kwh) END AS growth
      FROM s a JOIN s b ON a.site_code = b.site_code AND b.m = a.m + INTERVAL 1 MONTH GROUP BY 1, 2),
i AS (SELECT r.region, d AS m, coalesce(n, 0) AS n_sites, growth,
             100 * product(coalesce(growth, 1)) OVER (PARTITION BY r.region ORDER BY d) AS chain_index
      FROM (SELECT DISTINCT region FROM tariffs WHERE region IS NOT NULL) r
      CROSS JOIN unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) t(d)
      LEFT JOIN g ON g.region = r.region AND g.m = d)
SELECT region, strftime(m, '%Y-%m') AS month, n_sites, growth, chain_index, min(chain_index) OVER w AS low_index,
       stddev_samp(growth) OVER w AS volatility
FROM i WINDOW w AS (PARTITION BY region ORDER BY m)"""

WEATHER_ADJUSTED_SAVINGS_SQL = f"""WITH d AS (
  SELECT site_code, left(month, 4) AS y4, hdd / n_temp_days AS x, kwh_total AS y FROM ({DEGREE_DAY_ENERGY_SQL})
  WHERE hdd IS NOT NULL AND left(month, 4) IN ('2023', '2024')),
b AS (SELECT site_code, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
      FROM d WHERE y4 = '2023' GROUP BY 1 HAVING count(*) >= 3 AND min(x) < max(x)),
n AS (SELECT site_code, count(*) FILTER (WHERE y4 = '2023') AS n_base, count(*) FILTER (WHERE y4 = '2024') AS n_report FROM d GROUP BY 1),
r AS (SELECT d.site_code, sum(y) AS actual_kwh, sum(intercept + slope * x) AS expected_kwh
      FROM d LEFT JOIN b USING (site_code) WHERE y4 = '2024' GROUP BY 1)
SELECT n.site_code, n_base, n_report, slope, intercept, actual_kwh, expected_kwh, expected_kwh - actual_kwh AS saved_kwh,
       CASE WHEN expected_kwh > 0 THEN (expected_kwh - actual_kwh) / expected_kwh END AS saved_share
FROM n LEFT JOIN b USING (site_code) LEFT JOIN r USING (site_code)"""

SITE_HANDOVER_READINGS_SQL = f"""WITH m AS (SELECT * FROM ({USABLE_MESSAGES_SQL}) WHERE kwh IS NOT NULL),
s AS (SELECT site_id, min(upper(trim(site_code))) AS code FROM sites GROUP BY 1),
c AS (SELECT change_id, changed_at, coalesce(s.code, upper(trim(c.site_code))) AS site_code
      FROM (SELECT DISTINCT * FROM site_changes) c LEFT JOIN s USING (site_id)),
j AS (SELECT c.change_id, m.meter, c.site_code, c.changed_at,
             max({{'ts': ts, 'id': msg_id, 'kwh': kwh}}) FILTER (WHERE ts < changed_at) AS b,
             min({{'ts': ts, 'id': msg_id, 'kwh': kwh}}) FILTER (WHERE ts >= changed_at) AS a
      FROM c LEFT JOIN m ON m.site_code = c.site_code GROUP BY 1, 2, 3, 4),
g AS (SELECT *, date_diff('microsecond', b.ts, changed_at) AS since, date_diff('microsecond', changed_at, a.ts) AS until FROM j)
SELECT change_id, meter, site_code, changed_at, b.id AS before_msg_id, b.ts AS before_ts, b.kwh AS before_kwh,
       a.id AS after_msg_id, a.ts AS after_ts, a.kwh AS after_kwh,
       CASE WHEN until IS NULL OR since <= until THEN b.id ELSE a.id END AS nearest_msg_id, least(since, until) / 1e6 AS gap_s
FROM g"""
