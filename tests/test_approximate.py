"""Jobs whose result is approximate or has no SQL statement, checked against brute force."""

import bisect

import pandas as pd
from pyspark.sql import functions as F

from tablekit.plans import messages as M
from tablekit.plans.common import messages, raw_messages


def test_distinct_estimates_within_five_percent(spark, base):
    est = {r["day"]: r for r in M.distinct_devices_approx(spark, base).collect()}
    exact = raw_messages(spark, base).groupBy(F.to_date("received_at").alias("day")).agg(
        F.count_distinct("device_id").alias("d"), F.count_distinct("msg_id").alias("m")).collect()
    assert len(est) == len(exact)
    for r in exact:
        e = est[r["day"]]
        assert abs(e["approx_devices"] - r["d"]) <= 0.05 * r["d"]
        assert abs(e["approx_msgs"] - r["m"]) <= 0.05 * r["m"]


def test_approximate_quantiles_are_observed_values_near_the_exact_rank(spark, base):
    values = messages(spark, base).where(F.col("kwh").isNotNull()).groupBy("site_code") \
        .agg(F.sort_array(F.collect_list("kwh")).alias("v")).collect()
    got = {r["site_code"]: r for r in M.site_energy_quantiles_approx(spark, base).collect()}
    assert len(got) == len(values)
    for r in values:
        v, a = r["v"], got[r["site_code"]]
        n = len(v)
        assert a["n"] == n
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            target = int(q * (n - 1))
            lo, hi = bisect.bisect_left(v, a[name]), bisect.bisect_right(v, a[name]) - 1
            assert lo <= hi, "value must be one of the site's values"
            assert lo <= target + 0.01 * n and hi >= target - 0.01 * n
