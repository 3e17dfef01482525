"""Shared building blocks of the energy-meter jobs: cleaned inputs and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions.numbers import clean_temp
from tablekit.functions.text import casefold, norm_code, strip_ws
from tablekit.functions.time import trunc_hour
from tablekit.sources.messages import flat_messages
from tablekit.sources.tables import read_table


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "device_messages", ["msg_id", "received_at", "device_id", "payload"])


def messages(spark: SparkSession, base: str) -> DataFrame:
    """Usable device messages, one per msg_id (see :func:`tablekit.sources.messages.flat_messages`)."""
    return flat_messages(raw_messages(spark, base))


def tariff_regions(spark: SparkSession, base: str) -> DataFrame:
    """Canonical region names with their caseless key (a small, fixed-size table)."""
    return read_table(spark, base, "tariffs", ["region"]).distinct() \
        .select(F.col("region").alias("region_name"), casefold(F.col("region")).alias("_region_key"))


def canonical_region(sites: DataFrame, regions: DataFrame, out: str = "region") -> DataFrame:
    """Replace ``region`` of ``sites`` by the tariff region it equals ignoring case, else NULL."""
    keyed = sites.withColumn("_region_key", casefold(strip_ws(F.col("region"))))
    joined = keyed.join(regions, "_region_key", "left")
    return joined.drop("_region_key", "region").withColumnRenamed("region_name", out)


def site_lookup(spark: SparkSession, base: str) -> DataFrame:
    """site_code (trimmed, upper-cased) -> site_id, station_id and canonical region.

    Codes are unique in the site master once normalised; if two rows share a code, the lowest
    site_id is kept so that a lookup never multiplies rows.
    """
    sites = read_table(spark, base, "sites", ["site_id", "site_code", "region", "station_id"])
    sites = canonical_region(sites, tariff_regions(spark, base))
    keyed = sites.select(norm_code(F.col("site_code")).alias("site_code"), "site_id", "station_id", "region")
    return keyed.groupBy("site_code").agg(
        F.min_by(F.struct("site_id", "station_id", "region"), F.col("site_id")).alias("_s")
    ).select("site_code", "_s.site_id", "_s.station_id", "_s.region")


def with_region(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """``rows`` (by site_code) whose site has a canonical region, with that ``region``.

    Join totals per site rather than messages where possible: a busy site then meets the join as
    a few rows.
    """
    sites = site_lookup(spark, base).where(F.col("region").isNotNull()).select("site_code", "region")
    return rows.join(sites, "site_code", "inner")


def messages_with_region(spark: SparkSession, base: str) -> DataFrame:
    """Usable messages whose site has a canonical region, with that ``region``."""
    return with_region(spark, base, messages(spark, base))


def weather(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """weather_obs with ``temp``: temp_c with NaN and the 999.9 sentinel made NULL."""
    cols = columns or ["obs_id", "station_id", "observed_at", "temp_c", "rel_humidity", "source"]
    df = read_table(spark, base, "weather_obs", cols)
    return df.withColumn("temp", clean_temp(F.col("temp_c"))) if "temp_c" in cols else df


def hourly_site_energy(msgs: DataFrame, by: tuple[str, ...] = ("site_code",)) -> DataFrame:
    """Hourly energy per series: sum of non-null kwh per hour with a message (NULL when none).

    Aggregated with a partial step on every map task, so a busy site never reaches the shuffle
    as raw rows; the result has at most one row per series and hour of the period.
    """
    return msgs.groupBy(*by, trunc_hour(F.col("ts")).alias("hour")) \
        .agg(F.sum("kwh").alias("kwh"), F.count(F.lit(1)).alias("n_msgs"))


# Usable device messages in DuckDB SQL, as an independent statement of the decoder's rules:
# a JSON object with text site and meter, ts as ISO-8601 UTC text or epoch seconds, the
# earliest delivery of each msg_id.  Other reference queries build on it.
USABLE_MESSAGES_SQL = r"""
WITH p AS (
  SELECT msg_id, received_at, device_id, payload,
         json_valid(payload) AND ltrim(payload) LIKE '{%' AS ok_json
  FROM device_messages
), t AS (
  SELECT msg_id, received_at, device_id,
         json_type(payload, '$.site') AS site_t, json_type(payload, '$.meter') AS meter_t,
         json_type(payload, '$.ts') AS ts_t, json_type(payload, '$.kwh') AS kwh_t,
         json_type(payload, '$.env.temp_c') AS temp_t,
         payload->>'$.site' AS site, payload->>'$.meter' AS meter, payload->>'$.ts' AS ts_s,
         payload->>'$.kwh' AS kwh_s, payload->>'$.env.temp_c' AS temp_s
  FROM p WHERE ok_json
), v AS (
  SELECT msg_id, received_at, device_id,
         upper(trim(site)) AS site_code, upper(trim(meter)) AS meter,
         CASE WHEN ts_t = 'VARCHAR' THEN try_strptime(ts_s, '%Y-%m-%dT%H:%M:%SZ')
              WHEN ts_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN make_timestamp(CAST(round(CAST(ts_s AS DOUBLE) * 1000000) AS BIGINT))
         END AS ts,
         CASE WHEN kwh_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(kwh_s AS DOUBLE)
              WHEN kwh_t = 'VARCHAR' AND regexp_full_match(trim(kwh_s), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(kwh_s) AS DOUBLE)
         END AS kwh,
         CASE WHEN temp_t IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(temp_s AS DOUBLE) END AS temp_c,
         site_t, meter_t
  FROM t
), u AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, device_id) AS rn
  FROM v WHERE site_t = 'VARCHAR' AND meter_t = 'VARCHAR' AND ts IS NOT NULL
)
SELECT msg_id, received_at, device_id, site_code, meter, ts, kwh, temp_c,
       CAST(floor(date_diff('microsecond', ts, received_at) / 1000000.0) AS BIGINT) AS lag_s
FROM u WHERE rn = 1
"""

# Canonical region of each site in DuckDB SQL (trimmed, matched ignoring case), and the usable
# messages that have one.  Used as building blocks of the regional reference queries.
SITE_REGION_SQL = r"""
SELECT upper(trim(s.site_code)) AS site_code, s.site_id, s.station_id, r.region
FROM sites s LEFT JOIN (SELECT DISTINCT region FROM tariffs) r ON lower(trim(s.region)) = lower(r.region)
"""

MESSAGES_WITH_REGION_SQL = f"""
WITH m AS ({USABLE_MESSAGES_SQL}), sr AS ({SITE_REGION_SQL})
SELECT m.*, sr.region FROM m JOIN sr USING (site_code) WHERE sr.region IS NOT NULL
"""
