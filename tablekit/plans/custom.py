"""Jobs that run user-supplied pandas functions on Spark, and the consolidated reading series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.functions.time import trunc_hour
from tablekit.operators.udfs import apply_aggregate, apply_column, apply_table
from tablekit.plans.common import USABLE_MESSAGES_SQL, hourly_site_energy, messages
from tablekit.plans.exports import EXPORT_ROWS_SQL, exports, latest_export_hourly
from tablekit.plans.workbooks import WORKBOOK_READINGS_SQL, readings

PLAUSIBLE_MAX_KWH = 50.0  # a reading above this fades in plausibility with scale 50 kWh


def plausibility_score(kwh: pd.Series) -> pd.Series:
    """1 inside [0, 50] kWh, 0 below zero, exp(-(kwh - 50) / 50) above; missing stays missing."""
    k = kwh.astype("float64")
    score = np.where(k < 0, 0.0, np.where(k <= PLAUSIBLE_MAX_KWH, 1.0, np.exp(-(k - PLAUSIBLE_MAX_KWH) / PLAUSIBLE_MAX_KWH)))
    return pd.Series(score, index=kwh.index).where(k.notna())


def reading_plausibility_udf(spark: SparkSession, base: str) -> DataFrame:
    """Every reading scored by a vectorised plausibility function (Arrow batches)."""
    m = messages(spark, base)
    score = apply_column(plausibility_score, "double", "kwh")
    return m.select("msg_id", "site_code", "meter", "kwh", score.alias("score")) \
        .withColumn("plausible", F.col("score") >= 0.5)


def _rms_partial(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per meter in one batch: count, sum, sum of squares and maximum of non-null readings."""
    k = pdf["kwh"]
    parts = pdf.assign(_sq=k * k).groupby(["site_code", "meter"], dropna=False)
    out = parts.agg(n=("kwh", "count"), s=("kwh", "sum"), ss=("_sq", "sum"), mx=("kwh", "max")).reset_index()
    return out.astype({"n": "int64"})


def _rms_combine(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per meter: n, root mean square and peak-to-mean ratio from the partial rows."""
    g = pdf.groupby(["site_code", "meter"], dropna=False).agg(n=("n", "sum"), s=("s", "sum"), ss=("ss", "sum"),
                                                              mx=("mx", "max")).reset_index()
    n = g["n"].astype("float64")
    mean = g["s"] / n.where(n > 0)
    return pd.DataFrame({"site_code": g["site_code"], "meter": g["meter"], "n": g["n"].astype("int64"),
                         "rms_kwh": np.sqrt(g["ss"] / n.where(n > 0)),
                         "peak_to_mean": g["mx"] / mean.where(mean != 0)})


def custom_group_reduction(spark: SparkSession, base: str) -> DataFrame:
    """Per site meter, a user-supplied reduction: count, root mean square and peak-to-mean ratio
    of the readings, as vectorised partials per batch merged per meter."""
    m = messages(spark, base).select("site_code", "meter", "kwh")
    return apply_aggregate(m, ["site_code", "meter"], _rms_partial,
                           "site_code string, meter string, n long, s double, ss double, mx double",
                           _rms_combine, "site_code string, meter string, n long, rms_kwh double, peak_to_mean double")


def load_peaks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Runs of consecutive hours whose energy exceeds twice the site's median hourly energy."""
    s = pdf.dropna(subset=["kwh"]).sort_values("hour")
    cols = ["site_code", "run_start", "run_end", "n_hours", "kwh_total"]
    if s.empty:
        return pd.DataFrame(columns=cols)
    high = s["kwh"] > 2 * s["kwh"].median()
    h = s[high]
    if h.empty:
        return pd.DataFrame(columns=cols)
    step = h["hour"].diff() != pd.Timedelta(hours=1)
    run = step.cumsum()
    g = h.groupby(run)
    return pd.DataFrame({"site_code": s["site_code"].iloc[0], "run_start": g["hour"].min().values,
                         "run_end": g["hour"].max().values, "n_hours": g.size().values.astype("int64"),
                         "kwh_total": g["kwh"].sum().values})


def per_series_custom_transform(spark: SparkSession, base: str) -> DataFrame:
    """A user-supplied table function on each site's whole hourly series (here: load peaks).

    The series is the site's hourly energy, bounded by the period length, so a site's group
    fits a task however many messages the site sends.
    """
    hourly = hourly_site_energy(messages(spark, base)).select("site_code", "hour", "kwh")
    return apply_table(hourly, load_peaks,
                       "site_code string, run_start timestamp_ntz, run_end timestamp_ntz, n_hours long, kwh_total double",
                       by=["site_code"], order=["hour"])


def readings_consolidate(spark: SparkSession, base: str, plausible: tuple[float, float] = (0.0, 10000.0)) -> DataFrame:
    """One hourly kWh series per site and meter from all three sources.

    Device hourly sums are preferred, then the latest billing export, then the mean of plausible
    workbook readings in the hour.  ``n_sources`` tells how many sources had a value.  Workbook
    readings outside the range ``plausible`` (kWh) are taken for typos: they don't enter the mean, but
    ``n_implausible`` counts them, and an hour that has nothing else stays, with NULL energy.
    """
    fits = F.col("reading_kwh").between(*plausible)
    dev = hourly_site_energy(messages(spark, base), ("site_code", "meter")).select(
        "site_code", "meter", "hour", F.col("kwh").alias("device_kwh"))
    exp = latest_export_hourly(exports(spark, base))
    wb = readings(spark, base).where(F.col("reading_kwh").isNotNull() & F.col("site_code").isNotNull()
                                     & F.col("meter").isNotNull() & F.col("read_at").isNotNull()) \
        .groupBy("site_code", "meter", trunc_hour(F.col("read_at")).alias("hour")) \
        .agg(F.avg(F.when(fits, F.col("reading_kwh"))).alias("workbook_kwh"), F.count_if(~fits).alias("n_implausible"))
    j = dev.join(exp, ["site_code", "meter", "hour"], "full").join(wb, ["site_code", "meter", "hour"], "full")
    src = F.when(F.col("device_kwh").isNotNull(), "device").when(F.col("export_kwh").isNotNull(), "export") \
        .when(F.col("workbook_kwh").isNotNull(), "workbook")
    n = sum(F.col(c).isNotNull().cast("int") for c in ("device_kwh", "export_kwh", "workbook_kwh"))
    return j.select("site_code", "meter", "hour", F.coalesce("device_kwh", "export_kwh", "workbook_kwh").alias("kwh"),
                    src.alias("source"), n.alias("n_sources"), F.coalesce("n_implausible", F.lit(0)).alias("n_implausible")) \
        .where(F.col("kwh").isNotNull() | (F.col("n_implausible") > 0))


# Reference statements in DuckDB SQL.
READING_PLAUSIBILITY_UDF_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}),
s AS (SELECT msg_id, site_code, meter, kwh,
             CASE WHEN kwh IS NULL THEN NULL WHEN kwh < 0 THEN 0.0 WHEN kwh <= 50 THEN 1.0 ELSE exp(-(kwh - 50) / 50) END AS score
      FROM m)
SELECT *, score >= 0.5 AS plausible FROM s"""

CUSTOM_GROUP_REDUCTION_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL})
SELECT site_code, meter, count(kwh) AS n, sqrt(avg(kwh * kwh)) AS rms_kwh,
       CASE WHEN avg(kwh) <> 0 THEN max(kwh) / avg(kwh) END AS peak_to_mean
FROM m GROUP BY site_code, meter"""

PER_SERIES_CUSTOM_TRANSFORM_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}),
h AS (SELECT site_code, date_trunc('hour', ts) AS hour, sum(kwh) AS kwh FROM m GROUP BY 1, 2 HAVING sum(kwh) IS NOT NULL),
q AS (SELECT site_code, quantile_cont(kwh, 0.5) AS med FROM h GROUP BY 1),
x AS (SELECT h.* FROM h JOIN q USING (site_code) WHERE kwh > 2 * med),
r AS (SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY site_code ORDER BY hour) = hour - INTERVAL 1 HOUR THEN 0 ELSE 1 END AS brk FROM x),
g AS (SELECT *, sum(brk) OVER (PARTITION BY site_code ORDER BY hour) AS grp FROM r)
SELECT site_code, min(hour) AS run_start, max(hour) AS run_end, count(*) AS n_hours, sum(kwh) AS kwh_total
FROM g GROUP BY site_code, grp"""

READINGS_CONSOLIDATE_SQL = f"""WITH m AS ({USABLE_MESSAGES_SQL}), e AS ({EXPORT_ROWS_SQL}), r AS ({WORKBOOK_READINGS_SQL}),
d AS (SELECT site_code, meter, date_trunc('hour', ts) AS hour, sum(kwh) AS device_kwh FROM m GROUP BY 1, 2, 3),
x AS (SELECT site_code, meter, period_start AS hour, arg_max_null(kwh, (export_id, line_no)) AS export_kwh FROM e GROUP BY 1, 2, 3),
w AS (SELECT site_code, meter, date_trunc('hour', read_at) AS hour, avg(reading_kwh) FILTER (WHERE reading_kwh BETWEEN 0 AND 10000) AS workbook_kwh,
             count(*) FILTER (WHERE reading_kwh NOT BETWEEN 0 AND 10000) AS n_implausible FROM r
      WHERE reading_kwh IS NOT NULL AND site_code IS NOT NULL AND meter IS NOT NULL AND read_at IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT site_code, meter, hour FROM d UNION SELECT site_code, meter, hour FROM x UNION SELECT site_code, meter, hour FROM w),
j AS (SELECT k.*, device_kwh, export_kwh, workbook_kwh, coalesce(n_implausible, 0) AS n_implausible FROM k LEFT JOIN d USING (site_code, meter, hour)
      LEFT JOIN x USING (site_code, meter, hour) LEFT JOIN w USING (site_code, meter, hour))
SELECT site_code, meter, hour, coalesce(device_kwh, export_kwh, workbook_kwh) AS kwh,
       CASE WHEN device_kwh IS NOT NULL THEN 'device' WHEN export_kwh IS NOT NULL THEN 'export' WHEN workbook_kwh IS NOT NULL THEN 'workbook' END AS source,
       CAST((device_kwh IS NOT NULL)::INT + (export_kwh IS NOT NULL)::INT + (workbook_kwh IS NOT NULL)::INT AS INT) AS n_sources, n_implausible
FROM j WHERE coalesce(device_kwh, export_kwh, workbook_kwh) IS NOT NULL OR n_implausible > 0"""
