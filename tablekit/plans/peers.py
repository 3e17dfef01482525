"""Sites compared with the sites most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions.text import norm_code
from tablekit.operators.nearest import nearest_rows
from tablekit.plans.common import USABLE_MESSAGES_SQL, messages
from tablekit.plans.sites import SITE_ATTRS_FLATTEN_SQL, site_attrs_flatten
from tablekit.sources.tables import read_table


def site_peer_benchmark(spark: SparkSession, base: str, n_peers: int = 20) -> DataFrame:
    """Energy per square metre of each site against the median of sites with the same heating and most
    similar floor area; ``excess_kwh`` is what the site would save at that median.

    Sites without energy, heating or floor area take no part.
    """
    energy = messages(spark, base).groupBy("site_code").agg(F.sum("kwh").alias("kwh")).where("kwh > 0")
    ids = read_table(spark, base, "sites", ["site_id", "site_code"]).groupBy(norm_code(F.col("site_code")).alias("site_code")) \
        .agg(F.min("site_id").alias("site_id"))
    built = site_attrs_flatten(spark, base).where("floor_m2 > 0 and heating is not null").groupBy("site_id") \
        .agg(F.min(F.struct("floor_m2", "heating")).alias("_b")).select("site_id", "_b.*")
    sites = energy.join(ids, "site_code").join(built, "site_id") \
        .select("site_id", "floor_m2", "heating", (F.col("kwh") / F.col("floor_m2")).alias("intensity"))
    near = nearest_rows(sites, "site_id", "floor_m2", n_peers, by=["heating"], take=["intensity"], name="peers")
    n = F.size("peers")
    values = F.array_sort("peers.intensity")
    median = (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2
    return near.select("site_id", "floor_m2", "heating", "intensity", n.cast("long").alias("n_peers"), median.alias("peer_median")) \
        .withColumn("excess_kwh", (F.col("intensity") - F.col("peer_median")) * F.col("floor_m2"))


SITE_PEER_BENCHMARK_SQL = f"""WITH e AS (SELECT site_code, sum(kwh) AS kwh FROM ({USABLE_MESSAGES_SQL}) GROUP BY 1 HAVING sum(kwh) > 0),
i AS (SELECT upper(trim(site_code)) AS site_code, min(site_id) AS site_id FROM sites GROUP BY 1),
b AS (SELECT site_id, min((floor_m2, heating)) AS b FROM ({SITE_ATTRS_FLATTEN_SQL}) WHERE floor_m2 > 0 AND heating IS NOT NULL GROUP BY 1),
s AS (SELECT site_id, b[1] AS floor_m2, b[2] AS heating, kwh / b[1] AS intensity FROM e JOIN i USING (site_code) JOIN b USING (site_id)),
p AS (SELECT s.site_id, o.intensity, row_number() OVER (PARTITION BY s.site_id ORDER BY abs(s.floor_m2 - o.floor_m2), o.site_id) AS nth
      FROM s JOIN s o ON s.heating = o.heating AND s.site_id <> o.site_id),
m AS (SELECT site_id, count(*) AS n_peers, median(intensity) AS peer_median FROM p WHERE nth <= 20 GROUP BY 1)
SELECT site_id, floor_m2, heating, intensity, coalesce(n_peers, 0) AS n_peers, peer_median,
       (intensity - peer_median) * floor_m2 AS excess_kwh
FROM s LEFT JOIN m USING (site_id)"""
