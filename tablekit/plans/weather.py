"""Weather observation jobs: cleaning, summaries, fills, rolling windows, ranks and resampling.

Per-station time-ordered work uses the chunked window operators, so a station with a very
large share of observations is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tablekit.functions.numbers import clean_temp
from tablekit.functions.time import micros_between
from tablekit.functions.time import trunc_hour
from tablekit.functions.time import month_label
from tablekit.operators.aggregates import modes
from tablekit.operators.cleaning import drop_missing, fill_missing, mask
from tablekit.operators.ordering import rank, top_k
from tablekit.operators.quantiles import exact_quantiles
from tablekit.operators.reshape import melt, qcut
from tablekit.operators.windows import (
    fill_directional, fill_forward_limited, interpolate_time, rolling_rows, rolling_time, row_index, shift,
)
from tablekit.plans.common import weather

ORDER = ["observed_at", "obs_id"]
HOUR_US = 3600 * 1_000_000


def weather_clean(spark: SparkSession, base: str) -> DataFrame:
    """Sentinels and NaN to NULL, implausible values masked, source normalised, exact repeats
    (same station, time, values and source) reduced to the lowest obs_id."""
    t = clean_temp(F.col("temp_c"))
    h = F.col("rel_humidity")
    cleaned = weather(spark, base).select(
        "obs_id", "station_id", "observed_at",
        mask(t, ~t.between(-60, 60)).alias("temp_c"),
        mask(h, ~h.between(0, 100)).alias("rel_humidity"),
        F.lower(F.trim(F.col("source"))).alias("source"))
    keys = ["station_id", "observed_at", "temp_c", "rel_humidity", "source"]
    kept = cleaned.groupBy(*keys).agg(F.min("obs_id").alias("obs_id"))
    return kept.select("obs_id", "station_id", "observed_at", "temp_c", "rel_humidity", "source")


def station_source_modes(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent observation source per station, keeping every tied value."""
    src = weather(spark, base, ["station_id", "source"]).select("station_id", F.lower(F.trim("source")).alias("source"))
    return modes(src, "source", ["station_id"]).select("station_id", "source", "n")


def weather_describe(spark: SparkSession, base: str) -> DataFrame:
    """Describe table of temperature, humidity (numbers) and source (text)."""
    w = weather(spark, base).select("temp", F.col("rel_humidity").cast("double").alias("rel_humidity"), "source")
    qs = [0.25, 0.5, 0.75]
    names = ["p25", "p50", "p75"]
    nums = w.agg(*[e for c in ("temp", "rel_humidity") for e in (
        F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"),
        F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))])
    tq = exact_quantiles(w, "temp", qs, names=[f"temp_{n}" for n in names], count_name=None)
    hq = exact_quantiles(w, "rel_humidity", qs, names=[f"rel_humidity_{n}" for n in names], count_name=None)
    src_counts = w.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    src = src_counts.agg(F.sum("n").alias("s_count"), F.count(F.lit(1)).alias("s_unique"),
                         F.min_by(F.struct("source", "n"), F.struct(-F.col("n"), F.col("source"))).alias("_top"))
    one = nums.crossJoin(tq).crossJoin(hq).crossJoin(src)

    def stat(name, t, h, s):
        return F.struct(F.lit(name).alias("stat"), t.cast("double").alias("temp"),
                        h.cast("double").alias("rel_humidity"), s.cast("string").alias("source"))
    none = F.lit(None)
    rows = [
        stat("count", F.col("temp_count"), F.col("rel_humidity_count"), F.col("s_count")),
        stat("mean", F.col("temp_mean"), F.col("rel_humidity_mean"), none),
        stat("std", F.col("temp_std"), F.col("rel_humidity_std"), none),
        stat("min", F.col("temp_min"), F.col("rel_humidity_min"), none),
        stat("25%", F.col("temp_p25"), F.col("rel_humidity_p25"), none),
        stat("50%", F.col("temp_p50"), F.col("rel_humidity_p50"), none),
        stat("75%", F.col("temp_p75"), F.col("rel_humidity_p75"), none),
        stat("max", F.col("temp_max"), F.col("rel_humidity_max"), none),
        stat("unique", none, none, F.col("s_unique")),
        stat("top", none, none, F.col("_top.source")),
        stat("freq", none, none, F.col("_top.n")),
    ]
    return one.select(F.inline(F.array(*rows)))


def weather_fill_station_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing temperatures filled with the station's exact median temperature."""
    w = weather(spark, base, ["obs_id", "station_id", "temp_c"])
    f = fill_missing(w, "temp", ["station_id"], "median", name="temp_filled", flag="filled")
    return f.select("obs_id", "station_id", "temp_filled", "filled")


def hottest_obs_per_station_month(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` warmest observations per station and month, ties at the cut kept.

    A rank filter over the window lets Spark keep only the top rows of each group on every map
    task before the shuffle.
    """
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"]).where(F.col("temp").isNotNull()) \
        .withColumn("month", month_label(F.col("observed_at")))
    ranked = top_k(w, k, [F.col("temp").desc()], ["station_id", "month"], ties=True)
    return ranked.select("station_id", "month", "obs_id", "temp", "rank")


def weather_complete_obs(spark: SparkSession, base: str) -> DataFrame:
    """Observations with both a usable temperature and a humidity."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c", "rel_humidity"])
    return drop_missing(w, ["temp", "rel_humidity"]) \
        .select("obs_id", "station_id", "observed_at", "temp", "rel_humidity")


def weather_long_format(spark: SparkSession, base: str) -> DataFrame:
    """Two rows per observation (temp_c, rel_humidity), missing values kept."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c", "rel_humidity"]).select(
        "obs_id", "station_id", "observed_at", F.col("temp").alias("temp_c"),
        F.col("rel_humidity").cast("double").alias("rel_humidity"))
    return melt(w, ["obs_id", "station_id", "observed_at"], ["temp_c", "rel_humidity"], "variable", "value")


def temp_deciles(spark: SparkSession, base: str) -> DataFrame:
    """Equal-frequency deciles per station; equal edges collapse so equal values share a decile."""
    w = weather(spark, base, ["obs_id", "station_id", "temp_c"]).select("obs_id", "station_id", "temp")
    return qcut(w, "temp", 10, ["station_id"], "decile").select("obs_id", "station_id", "temp", "decile")


def weather_row_index(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free position of every observation in time order, overall and per station."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at"])
    g = row_index(w, ORDER, name="global_pos")
    s = row_index(w, ORDER, ["station_id"], name="station_pos").select("obs_id", "station_pos")
    return g.join(s, "obs_id").select("obs_id", "global_pos", "station_pos")


def daily_temp_rank(spark: SparkSession, base: str) -> DataFrame:
    """Stations ranked by daily mean temperature: average, dense and percent ranks."""
    daily = weather(spark, base, ["station_id", "observed_at", "temp_c"]) \
        .groupBy(F.to_date("observed_at").alias("day"), "station_id").agg(F.avg("temp").alias("mean_temp"))
    # Ranks run per day over one row per station (the station count bounds each window).
    r = rank(daily, "mean_temp", ["day"], "average", name="avg_rank", pct="pct_rank")
    r = rank(r, "mean_temp", ["day"], "dense", name="dense_rank")
    return r.select("day", "station_id", "mean_temp", F.col("avg_rank").cast("double"),
                    F.col("dense_rank").cast("int"), "pct_rank")


def temp_change_between_obs(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Change from each station's previous observation: lag, difference, percent change, minutes."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"])
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    s = shift(w, ["temp", "observed_at"], ["station_id"], ORDER, **kw)
    diff = F.col("temp") - F.col("prev_temp")
    return s.select("obs_id", "prev_temp", diff.alias("diff"),
                    F.when(F.col("prev_temp") != 0, diff / F.col("prev_temp")).alias("pct_change"),
                    F.floor(micros_between(F.col("prev_observed_at"), F.col("observed_at")) / F.lit(60_000_000)).cast("long")
                    .alias("minutes_since_prev"))


def weather_rolling_obs(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Mean and maximum temperature over each station's last five observations (3+ present)."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"])
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    r = rolling_rows(w, "temp", ["station_id"], ORDER, 5, {"roll_mean": "mean", "roll_max": "max"}, min_periods=3, **kw)
    return r.select("obs_id", "roll_mean", "roll_max")


def weather_rolling_24h(spark: SparkSession, base: str, chunk_us: int | None = None) -> DataFrame:
    """Trailing 24-hour mean, minimum and count of temperature at every observation."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"])
    r = rolling_time(w, "temp", "observed_at", ["station_id"], 24 * HOUR_US,
                     {"mean_24h": "mean", "min_24h": "min", "n_24h": "count"}, chunk_us=chunk_us)
    return r.select("obs_id", "mean_24h", "min_24h", "n_24h")


def weather_forward_fill(spark: SparkSession, base: str, limit: int = 3, chunk_rows: int | None = None) -> DataFrame:
    """Forward fill over at most ``limit`` missing observations; backward fill without limit."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"]).select(
        "obs_id", "station_id", "observed_at", "temp")
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    f = fill_forward_limited(w, "temp", ["station_id"], ORDER, limit, "temp_ffill", **kw)
    b = fill_directional(w, "temp", ["station_id"], ORDER, "temp_bfill", direction="backward", **kw)
    return f.select("obs_id", "temp_ffill").join(b.select("obs_id", "temp_bfill"), "obs_id")


def weather_interpolate(spark: SparkSession, base: str, chunk_rows: int | None = None) -> DataFrame:
    """Missing temperatures interpolated linearly in time within each station."""
    w = weather(spark, base, ["obs_id", "station_id", "observed_at", "temp_c"]).select(
        "obs_id", "station_id", "observed_at", "temp")
    kw = {"chunk_rows": chunk_rows} if chunk_rows else {}
    return interpolate_time(w, "temp", "observed_at", ["station_id"], ORDER, "temp_interp", **kw) \
        .select("obs_id", "temp_interp")


def weather_hourly_resample(spark: SparkSession, base: str) -> DataFrame:
    """Hourly mean temperature per station on a complete hourly grid, empty hours forward-filled."""
    w = weather(spark, base, ["station_id", "observed_at", "temp_c"])
    hourly = w.groupBy("station_id", trunc_hour(F.col("observed_at")).alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n_obs"), F.avg("temp").alias("mean_temp"))
    # A station has at most one row per hour of the period here, so plain windows suffice.  Each row then
    # brings the empty hours after it, and the grid, far larger than the observations, is never shuffled.
    series = Window.partitionBy("station_id").orderBy("hour")
    known = hourly.select("*", F.last("mean_temp", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0)).alias("temp_filled"),
                          F.coalesce(F.lead("hour").over(series) - F.expr("INTERVAL 1 HOUR"), F.col("hour")).alias("_until"))
    grid = known.withColumn("_slot", F.explode(F.sequence("hour", "_until", F.expr("INTERVAL 1 HOUR"))))
    observed = F.col("_slot") == F.col("hour")
    return grid.select("station_id", F.col("_slot").alias("hour"), F.when(observed, F.col("n_obs")).otherwise(0).alias("n_obs"),
                       F.when(observed, F.col("mean_temp")).alias("mean_temp"), "temp_filled")


# Reference statements in DuckDB SQL.
_T = "CASE WHEN isnan(temp_c) OR temp_c = 999.9 THEN NULL ELSE temp_c END"
_W = f"WITH w AS (SELECT *, {_T} AS temp FROM weather_obs)"

WEATHER_CLEAN_SQL = f"""WITH c AS (
  SELECT obs_id, station_id, observed_at,
         CASE WHEN {_T} BETWEEN -60 AND 60 THEN {_T} END AS temp_c,
         CASE WHEN rel_humidity BETWEEN 0 AND 100 THEN rel_humidity END AS rel_humidity,
         lower(trim(source)) AS source FROM weather_obs)
SELECT min(obs_id) AS obs_id, station_id, observed_at, temp_c, rel_humidity, source
FROM c GROUP BY station_id, observed_at, temp_c, rel_humidity, source"""

STATION_SOURCE_MODES_SQL = """WITH c AS (
  SELECT station_id, lower(trim(source)) AS source, count(*) AS n FROM weather_obs GROUP BY 1, 2)
SELECT station_id, source, n FROM c WHERE n = (SELECT max(n) FROM c c2 WHERE c2.station_id = c.station_id)"""

WEATHER_DESCRIBE_SQL = f"""{_W}, s AS (SELECT source, count(*) AS n FROM w GROUP BY source)
SELECT 'count' AS stat, CAST(count(temp) AS DOUBLE) AS temp, CAST(count(rel_humidity) AS DOUBLE) AS rel_humidity,
       CAST(count(source) AS VARCHAR) AS source FROM w
UNION ALL SELECT 'mean', avg(temp), avg(rel_humidity), NULL FROM w
UNION ALL SELECT 'std', stddev_samp(temp), stddev_samp(rel_humidity), NULL FROM w
UNION ALL SELECT 'min', min(temp), min(rel_humidity), NULL FROM w
UNION ALL SELECT '25%', quantile_cont(temp, 0.25), quantile_cont(rel_humidity, 0.25), NULL FROM w
UNION ALL SELECT '50%', quantile_cont(temp, 0.5), quantile_cont(rel_humidity, 0.5), NULL FROM w
UNION ALL SELECT '75%', quantile_cont(temp, 0.75), quantile_cont(rel_humidity, 0.75), NULL FROM w
UNION ALL SELECT 'max', max(temp), max(rel_humidity), NULL FROM w
UNION ALL SELECT 'unique', NULL, NULL, CAST(count(*) AS VARCHAR) FROM s WHERE source IS NOT NULL
UNION ALL SELECT 'top', NULL, NULL, arg_min(source, (-n, source)) FROM s WHERE source IS NOT NULL
UNION ALL SELECT 'freq', NULL, NULL, CAST(max(n) AS VARCHAR) FROM s WHERE source IS NOT NULL"""

WEATHER_FILL_STATION_MEDIAN_SQL = f"""{_W}, m AS (SELECT station_id, quantile_cont(temp, 0.5) AS med FROM w GROUP BY 1)
SELECT obs_id, station_id, coalesce(temp, med) AS temp_filled, temp IS NULL AND med IS NOT NULL AS filled
FROM w LEFT JOIN m USING (station_id)"""

HOTTEST_OBS_PER_STATION_MONTH_SQL = f"""{_W}, r AS (
  SELECT station_id, strftime(observed_at, '%Y-%m') AS month, obs_id, temp,
         CAST(rank() OVER (PARTITION BY station_id, strftime(observed_at, '%Y-%m') ORDER BY temp DESC) AS INT) AS rank
  FROM w WHERE temp IS NOT NULL)
SELECT * FROM r WHERE rank <= 3"""

WEATHER_COMPLETE_OBS_SQL = f"""{_W}
SELECT obs_id, station_id, observed_at, temp, rel_humidity FROM w WHERE temp IS NOT NULL AND rel_humidity IS NOT NULL"""

WEATHER_LONG_FORMAT_SQL = f"""{_W}
SELECT obs_id, station_id, observed_at, 'temp_c' AS variable, temp AS value FROM w
UNION ALL SELECT obs_id, station_id, observed_at, 'rel_humidity', CAST(rel_humidity AS DOUBLE) FROM w"""

TEMP_DECILES_SQL = f"""{_W}, e AS (
  SELECT station_id, list_distinct(quantile_cont(temp, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS edges
  FROM w WHERE temp IS NOT NULL GROUP BY station_id)
SELECT obs_id, station_id, temp,
       CAST(greatest(len(list_filter(edges, lambda x: x < temp)) - 1, 0) AS INT) AS decile
FROM w JOIN e USING (station_id) WHERE temp IS NOT NULL"""

WEATHER_ROW_INDEX_SQL = """
SELECT obs_id, row_number() OVER (ORDER BY observed_at, obs_id) - 1 AS global_pos,
       row_number() OVER (PARTITION BY station_id ORDER BY observed_at, obs_id) - 1 AS station_pos
FROM weather_obs"""

DAILY_TEMP_RANK_SQL = f"""{_W}, d AS (
  SELECT CAST(observed_at AS DATE) AS day, station_id, avg(temp) AS mean_temp FROM w GROUP BY 1, 2),
r AS (
  SELECT day, station_id, mean_temp,
         rank() OVER (PARTITION BY day ORDER BY mean_temp) + (count(*) OVER (PARTITION BY day, mean_temp) - 1) / 2.0 AS avg_rank,
         CAST(dense_rank() OVER (PARTITION BY day ORDER BY mean_temp) AS INT) AS dense_rank,
         count(*) OVER (PARTITION BY day) AS n
  FROM d WHERE mean_temp IS NOT NULL)
SELECT day, station_id, mean_temp, CAST(avg_rank AS DOUBLE) AS avg_rank, dense_rank, avg_rank / n AS pct_rank FROM r
UNION ALL SELECT day, station_id, mean_temp, NULL, NULL, NULL FROM d WHERE mean_temp IS NULL"""

TEMP_CHANGE_BETWEEN_OBS_SQL = f"""{_W}, l AS (
  SELECT obs_id, temp, observed_at,
         lag(temp) OVER (PARTITION BY station_id ORDER BY observed_at, obs_id) AS prev_temp,
         lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at, obs_id) AS prev_at
  FROM w)
SELECT obs_id, prev_temp, temp - prev_temp AS diff,
       CASE WHEN prev_temp <> 0 THEN (temp - prev_temp) / prev_temp END AS pct_change,
       date_diff('minute', prev_at, observed_at) AS minutes_since_prev
FROM l"""

WEATHER_ROLLING_OBS_SQL = f"""{_W}, r AS (
  SELECT obs_id,
         count(temp) OVER win AS n, avg(temp) OVER win AS m, max(temp) OVER win AS x
  FROM w WINDOW win AS (PARTITION BY station_id ORDER BY observed_at, obs_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT obs_id, CASE WHEN n >= 3 THEN m END AS roll_mean, CASE WHEN n >= 3 THEN x END AS roll_max FROM r"""

WEATHER_ROLLING_24H_SQL = f"""{_W}
SELECT obs_id, avg(temp) OVER win AS mean_24h, min(temp) OVER win AS min_24h, count(temp) OVER win AS n_24h
FROM w WINDOW win AS (PARTITION BY station_id ORDER BY observed_at
                      RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)"""

WEATHER_FORWARD_FILL_SQL = f"""{_W}
SELECT obs_id,
       coalesce(temp, last_value(temp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY observed_at, obs_id
                ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)) AS temp_ffill,
       coalesce(temp, first_value(temp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY observed_at, obs_id
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS temp_bfill
FROM w"""

WEATHER_INTERPOLATE_SQL = f"""{_W}, n AS (
  SELECT obs_id, temp, epoch_us(observed_at) AS t,
         last_value(CASE WHEN temp IS NOT NULL THEN {{'v': temp, 't': epoch_us(observed_at)}} END IGNORE NULLS)
           OVER (PARTITION BY station_id ORDER BY observed_at, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
         first_value(CASE WHEN temp IS NOT NULL THEN {{'v': temp, 't': epoch_us(observed_at)}} END IGNORE NULLS)
           OVER (PARTITION BY station_id ORDER BY observed_at, obs_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS q
  FROM w)
SELECT obs_id, CASE WHEN temp IS NOT NULL THEN temp WHEN p IS NULL THEN NULL WHEN q IS NULL THEN p.v
                    WHEN q.t = p.t THEN p.v ELSE p.v + (q.v - p.v) * (t - p.t) / (q.t - p.t) END AS temp_interp
FROM n"""

WEATHER_HOURLY_RESAMPLE_SQL = f"""{_W}, h AS (
  SELECT station_id, date_trunc('hour', observed_at) AS hour, count(*) AS n_obs, avg(temp) AS mean_temp FROM w GROUP BY 1, 2),
g AS (
  SELECT station_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY station_id)
SELECT station_id, hour, coalesce(n_obs, 0) AS n_obs, mean_temp,
       last_value(mean_temp IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY hour
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_filled
FROM g LEFT JOIN h USING (station_id, hour)"""
