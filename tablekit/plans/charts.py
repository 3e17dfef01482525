"""Chart-ready tables of the energy data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.operators.charts import box_stats, category_shares, downsample_line, histogram, kernel_density, scatter_grid
from tablekit.plans.common import (
    MESSAGES_WITH_REGION_SQL, USABLE_MESSAGES_SQL, hourly_site_energy, messages, messages_with_region, weather, with_region,
)
from tablekit.plans.series import TEMP_ENERGY_PAIRS_SQL, temp_energy_pairs

# Temperature grid of the density chart: -30 to 50 in steps of 0.4 (201 points).
DENSITY_GRID = [round(-30 + 0.4 * i, 10) for i in range(201)]
DENSITY_BANDWIDTH = 1.5


def kwh_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of reading sizes in 50 equal bins, empty bins included."""
    return histogram(messages(spark, base), "kwh", 50)


def temp_energy_scatter_grid(spark: SparkSession, base: str) -> DataFrame:
    """40 x 40 heat-map grid of hourly energy against outdoor temperature."""
    return scatter_grid(temp_energy_pairs(spark, base), "x", "y", 40, 40)


def region_kwh_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of reading size per region."""
    return box_stats(messages_with_region(spark, base), "kwh", ["region"])


def temp_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of temperature on a fixed grid (bandwidth 1.5)."""
    return kernel_density(weather(spark, base, ["temp_c"]), "temp", DENSITY_GRID, DENSITY_BANDWIDTH)


def region_energy_shares(spark: SparkSession, base: str, top: int = 8) -> DataFrame:
    """Top regions by energy plus an 'other' slice, with shares and stack offsets."""
    energy = messages(spark, base).groupBy("site_code").agg(F.sum("kwh").alias("kwh"))
    totals = with_region(spark, base, energy).groupBy("region").agg(F.sum("kwh").alias("kwh"))
    return category_shares(totals, "region", "kwh", top)


def hot_site_line_downsample(spark: SparkSession, base: str, site: str = "S00-000001", width: int = 1000) -> DataFrame:
    """The busiest site's hourly energy line, down-sampled to four points per pixel column."""
    hourly = hourly_site_energy(messages(spark, base).where(F.col("site_code") == site))
    return downsample_line(hourly, "hour", "kwh", width).select("col", "hour", "kwh")


# Reference statements in DuckDB SQL.
KWH_HISTOGRAM_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}),
b AS (SELECT CASE WHEN min(kwh) = max(kwh) THEN min(kwh) - 0.5 ELSE min(kwh) END AS lo,
             CASE WHEN min(kwh) = max(kwh) THEN max(kwh) + 0.5 ELSE max(kwh) END AS hi FROM m WHERE kwh IS NOT NULL),
c AS (SELECT least(greatest(CAST(floor((kwh - lo) * 50.0 / (hi - lo)) AS INT), 0), 49) AS bin, count(*) AS n
      FROM m, b WHERE kwh IS NOT NULL GROUP BY 1),
g AS (SELECT CAST(range AS INT) AS bin FROM range(50)),
t AS (SELECT sum(n) AS total FROM c)
SELECT g.bin, lo + g.bin * (hi - lo) / 50 AS "left", lo + (g.bin + 1) * (hi - lo) / 50 AS "right",
       coalesce(n, 0) AS count, coalesce(n, 0) / (total * (hi - lo) / 50) AS density,
       sum(coalesce(n, 0)) OVER (ORDER BY g.bin) / total AS cum_share
FROM g CROSS JOIN b CROSS JOIN t LEFT JOIN c USING (bin)"""

TEMP_ENERGY_SCATTER_GRID_SQL = f"""WITH p AS ({TEMP_ENERGY_PAIRS_SQL}),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM p)
SELECT least(greatest(CAST(floor((x - xlo) * 40.0 / (xhi - xlo)) AS INT), 0), 39) AS ix,
       least(greatest(CAST(floor((y - ylo) * 40.0 / (yhi - ylo)) AS INT), 0), 39) AS iy, count(*) AS n, avg(y) AS mean_y
FROM p, b GROUP BY 1, 2"""

REGION_KWH_BOX_STATS_SQL = f"""WITH mr AS ({MESSAGES_WITH_REGION_SQL}),
q AS (SELECT region, count(kwh) AS n, quantile_cont(kwh, 0.25) AS q1, quantile_cont(kwh, 0.5) AS median,
             quantile_cont(kwh, 0.75) AS q3 FROM mr WHERE kwh IS NOT NULL GROUP BY region)
SELECT region, n, q1, median, q3, q3 - q1 AS iqr,
       min(kwh) FILTER (WHERE kwh BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_lo,
       max(kwh) FILTER (WHERE kwh BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE NOT kwh BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM mr JOIN q USING (region) WHERE kwh IS NOT NULL GROUP BY region, n, q1, median, q3"""

TEMP_DENSITY_SQL = """WITH v AS (SELECT temp_c AS v FROM weather_obs WHERE NOT isnan(temp_c) AND temp_c <> 999.9),
g AS (SELECT CAST(range AS INT) AS i, -30 + 0.4 * range AS x FROM range(201))
SELECT i, x, sum(exp(-0.5 * ((x - v) / 1.5) ^ 2) / sqrt(2 * pi())) / ((SELECT count(*) FROM v) * 1.5) AS density
FROM g, v GROUP BY i, x"""

REGION_ENERGY_SHARES_SQL = f"""WITH mr AS ({MESSAGES_WITH_REGION_SQL}),
r AS (SELECT region, sum(kwh) AS kwh, row_number() OVER (ORDER BY sum(kwh) DESC, region) AS rk FROM mr GROUP BY region),
l AS (SELECT region AS label, kwh, rk AS o FROM r WHERE rk <= 8
      UNION ALL SELECT 'other', sum(kwh), 9 FROM r WHERE rk > 8 HAVING count(*) > 0)
SELECT CAST(row_number() OVER (ORDER BY o) - 1 AS INT) AS pos, label, kwh, kwh / sum(kwh) OVER () AS share,
       coalesce(sum(kwh) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
FROM l"""

HOT_SITE_LINE_DOWNSAMPLE_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}),
h AS (SELECT date_trunc('hour', ts) AS hour, sum(kwh) AS kwh FROM m WHERE site_code = 'S00-000001' GROUP BY 1 HAVING sum(kwh) IS NOT NULL),
s AS (SELECT min(epoch_us(hour)) AS t0, max(epoch_us(hour)) AS t1 FROM h),
c AS (SELECT hour, kwh, CASE WHEN t1 = t0 THEN 0 ELSE least(CAST(floor((epoch_us(hour) - t0) * 1000.0 / (t1 - t0)) AS INT), 999) END AS col FROM h, s),
p AS (SELECT col, arg_min(hour, hour) AS h1, arg_max(hour, hour) AS h2, arg_min(hour, (kwh, hour)) AS h3,
             arg_max(hour, (kwh, -epoch_us(hour))) AS h4 FROM c GROUP BY col)
SELECT DISTINCT c.col, c.hour, c.kwh FROM c JOIN p ON c.col = p.col AND c.hour IN (p.h1, p.h2, p.h3, p.h4)"""
