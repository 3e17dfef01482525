"""Tariff jobs: prices in force at each reading, regional cost reports and tariff periods.

Tariffs are a short list (about a dozen regions, a few prices each; it does not grow with the
readings), so their periods join each reading as a small interval table: every reading meets
exactly one period of its region.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.time import month_label
from tablekit.operators.joins import asof_intervals, asof_within, interval_table
from tablekit.plans.common import (
    SITE_REGION_SQL, USABLE_MESSAGES_SQL, messages, site_lookup, weather,
)
from tablekit.sources.tables import read_table, write_table

THREE_HOURS_US = 3 * 3600 * 1_000_000


def tariffs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tariffs", ["tariff_id", "region", "valid_from", "price_per_kwh"])


def tariff_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods per region: [valid_from, next valid_from); on equal valid_from the higher tariff_id."""
    return interval_table(tariffs(spark, base), "region", "valid_from", tiebreak="tariff_id")


def priced_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every usable message with its site's region and the tariff in force at its time."""
    m = messages(spark, base).join(site_lookup(spark, base).select("site_code", "region"), "site_code", "left")
    p = tariff_periods(spark, base).select(F.col("region").alias("_t_region"), "tariff_id", "price_per_kwh",
                                           "valid_from", "valid_to")
    return asof_intervals(m, p, "region", "ts", "_t_region").drop("_t_region", "valid_from", "valid_to")


def message_tariff_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each device reading with the regional tariff in force at its time."""
    return priced_messages(spark, base).select(
        "msg_id", "site_code", "ts", "region", "tariff_id", "price_per_kwh",
        (F.col("kwh") * F.col("price_per_kwh")).alias("cost"))


def regional_monthly_cost(spark: SparkSession, base: str) -> DataFrame:
    """Monthly energy and cost per region, each reading priced at the tariff in force."""
    p = priced_messages(spark, base).where(F.col("region").isNotNull() & F.col("kwh").isNotNull())
    return p.groupBy("region", month_label(F.col("ts")).alias("month")).agg(
        F.sum("kwh").alias("kwh_total"), F.sum(F.col("kwh") * F.col("price_per_kwh")).alias("cost_total"),
        F.count_if(F.col("tariff_id").isNull()).alias("n_unpriced"))


def run_regional_monthly_cost(spark: SparkSession, base: str, out: str) -> str:
    """Write the regional cost report partitioned by month; return its location."""
    path = os.path.join(out, "regional_monthly_cost")
    write_table(regional_monthly_cost(spark, base), path, partition_by=["month"])
    return path


def tariff_period_energy(spark: SparkSession, base: str) -> DataFrame:
    """Energy and cost per tariff period, each reading placed in the period holding its time."""
    periods = tariff_periods(spark, base)
    p = priced_messages(spark, base).where(F.col("kwh").isNotNull()).groupBy("tariff_id").agg(
        F.count(F.lit(1)).alias("n_msgs"), F.sum("kwh").alias("kwh_total"))
    j = periods.join(p, "tariff_id", "left")
    return j.select("tariff_id", "region", "valid_from", "valid_to", F.coalesce("n_msgs", F.lit(0)).alias("n_msgs"),
                    "kwh_total", (F.col("kwh_total") * F.col("price_per_kwh")).alias("cost_total"))


def tariff_price_rounding(spark: SparkSession, base: str) -> DataFrame:
    """Prices in tenths of a cent with banker's rounding, whole cents, tenth digit and the step
    from the region's previous tariff in percent."""
    t = tariffs(spark, base)
    tenths = F.bround(F.col("price_per_kwh") * 1000, 0).cast("long")
    w = Window.partitionBy("region").orderBy("valid_from", "tariff_id")
    prev = F.lag("price_per_kwh").over(w)
    return t.select("tariff_id", tenths.alias("cents_tenths"),
                    F.floor(tenths / 10).cast("long").alias("whole_cents"),
                    F.pmod(tenths, F.lit(10)).cast("int").alias("tenth"),
                    F.when(prev != 0, (F.col("price_per_kwh") - prev) / prev * 100).alias("step_pct"))


def message_weather_asof(spark: SparkSession, base: str) -> DataFrame:
    """Each device reading with the latest observation of its site's station within three hours
    before it (ties on time to the higher obs_id)."""
    m = messages(spark, base).select("msg_id", "site_code", "ts") \
        .join(site_lookup(spark, base).select("site_code", "station_id"), "site_code", "left")
    obs = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"]).select(
        "obs_id", "station_id", "observed_at", F.col("temp").alias("obs_temp_c"))
    j = asof_within(m, obs, "station_id", "ts", "station_id", "observed_at", THREE_HOURS_US, "msg_id", tiebreak="obs_id")
    return j.select("msg_id", "ts", "station_id", F.col("_match.obs_id").alias("obs_id"),
                    F.col("_match.observed_at").alias("observed_at"), F.col("_match.obs_temp_c").alias("obs_temp_c"))


# Reference statements in DuckDB SQL.
_TP = """tp AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY region ORDER BY valid_from) AS valid_to
  FROM (SELECT * FROM tariffs QUALIFY row_number() OVER (PARTITION BY region, valid_from ORDER BY tariff_id DESC) = 1))"""

_PRICED = f"""WITH m AS ({USABLE_MESSAGES_SQL}), sr AS ({SITE_REGION_SQL}), {_TP},
pm AS (SELECT m.*, sr.region, tp.tariff_id, tp.price_per_kwh
       FROM m LEFT JOIN sr USING (site_code)
       LEFT JOIN tp ON tp.region = sr.region AND m.ts >= tp.valid_from AND (tp.valid_to IS NULL OR m.ts < tp.valid_to))"""

MESSAGE_TARIFF_ASOF_SQL = f"""{_PRICED}
SELECT msg_id, site_code, ts, region, tariff_id, price_per_kwh, kwh * price_per_kwh AS cost FROM pm"""

REGIONAL_MONTHLY_COST_SQL = f"""{_PRICED}
SELECT region, strftime(ts, '%Y-%m') AS month, sum(kwh) AS kwh_total, sum(kwh * price_per_kwh) AS cost_total,
       count(*) FILTER (WHERE tariff_id IS NULL) AS n_unpriced
FROM pm WHERE region IS NOT NULL AND kwh IS NOT NULL GROUP BY 1, 2"""

TARIFF_PERIOD_ENERGY_SQL = f"""{_PRICED},
e AS (SELECT tariff_id, count(*) AS n, sum(kwh) AS k FROM pm WHERE kwh IS NOT NULL GROUP BY 1)
SELECT tp.tariff_id, tp.region, tp.valid_from, tp.valid_to, coalesce(e.n, 0) AS n_msgs, e.k AS kwh_total,
       e.k * tp.price_per_kwh AS cost_total
FROM tp LEFT JOIN e USING (tariff_id)"""

TARIFF_PRICE_ROUNDING_SQL = """
WITH t AS (SELECT *, CAST(round_even(price_per_kwh * 1000, 0) AS BIGINT) AS ct,
                  lag(price_per_kwh) OVER (PARTITION BY region ORDER BY valid_from, tariff_id) AS prev FROM tariffs)
SELECT tariff_id, ct AS cents_tenths, CAST(floor(ct / 10) AS BIGINT) AS whole_cents, CAST(((ct % 10) + 10) % 10 AS INT) AS tenth,
       CASE WHEN prev <> 0 THEN (price_per_kwh - prev) / prev * 100 END AS step_pct FROM t"""

MESSAGE_WEATHER_ASOF_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}), sr AS ({SITE_REGION_SQL}),
w AS (SELECT obs_id, station_id, observed_at, CASE WHEN isnan(temp_c) OR temp_c = 999.9 THEN NULL ELSE temp_c END AS t
      FROM weather_obs),
c AS (SELECT m.msg_id, m.ts, sr.station_id, w.obs_id, w.observed_at, w.t,
             row_number() OVER (PARTITION BY m.msg_id ORDER BY w.observed_at DESC NULLS LAST, w.obs_id DESC NULLS LAST) AS rn
      FROM m LEFT JOIN sr USING (site_code)
      LEFT JOIN w ON w.station_id = sr.station_id AND w.observed_at <= m.ts AND w.observed_at >= m.ts - INTERVAL 3 HOUR)
SELECT msg_id, ts, station_id, obs_id, observed_at, t AS obs_temp_c FROM c WHERE rn = 1"""
