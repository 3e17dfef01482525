"""Joins of device messages: the messages must never be taken for a small table."""

import datetime
import json
import re

import pytest
from pyspark.sql import functions as F

from tablekit.plans import  tariffs
from tablekit.plans.common import messages, messages_with_region, with_region
from tablekit.sources.messages import flat_messages


def _size(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@pytest.fixture(scope="module")
def messages_base(spark, tmp_path_factory):
    """Made-up messages of 40 sites, with the other tables as small as can be."""
    base = str(tmp_path_factory.mktemp("messages"))
    start = datetime.datetime(2023, 1, 1)
    site = lambda i: f"S00-{i % 40:06d}"
    rows = [(i, start + datetime.timedelta(hours=i), f"D-{i % 40}", json.dumps(
        {"site": site(i), "meter": "M1", "ts": (start + datetime.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%SZ"), "kwh": i % 7 + 0.5})) for i in range(4000)]
    tables = {
        "device_messages": (rows, "msg_id long, received_at timestamp_ntz, device_id string, payload string"),
        "sites": ([(i, site(i), f"Site {i}", "North", i % 3, None, 10.0, [], "{}") for i in range(40)],
                  "site_id long, site_code string, site_name string, region string, station_id long, opened_on date, capacity_kw double, tags array<string>, attrs string"),
        "tariffs": ([(1, "North", start, 0.2, "EUR")], "tariff_id long, region string, valid_from timestamp_ntz, price_per_kwh double, currency string"),
        "weather_obs": ([(i, i % 3, start + datetime.timedelta(hours=i), 5.0 + i % 9, 50, "auto") for i in range(300)],
                        "obs_id long, station_id long, observed_at timestamp_ntz, temp_c double, rel_humidity int, source string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def test_decoded_messages_count_as_large_as_their_file(spark, messages_base):
    raw = spark.read.parquet(f"{messages_base}/device_messages.parquet")
    assert _size(flat_messages(raw)) > _size(raw) / 2


def test_messages_with_region_are_not_smaller_than_sites(spark, messages_base):
    sites = spark.read.parquet(f"{messages_base}/sites.parquet")
    assert _size(messages(spark, messages_base).select("site_code", "kwh")) > 2 * _size(sites)


def _sent_whole(spark, base, make) -> list[str]:
    """Scans of messages below a broadcast, with a limit for broadcasts far below the size of the messages."""
    size = _size(spark.read.parquet(f"{base}/device_messages.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size // 12))
    try:
        plan = make(spark, base)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    depth, sent = None, []
    for line in plan.split("\n"):
        node = re.match(r"[ :]*[:+]- ", line)  # other lines belong to texts with line breaks
        if not node:
            continue
        at = node.end()
        if depth is not None and at <= depth:
            depth = None
        # Joins on keys only: the one row of bounds that a grid needs may travel.
        if depth is None and "BroadcastExchange HashedRelation" in line:
            depth = at
        elif depth is not None and "FileScan" in line and "payload#" in line:
            sent.append(line)
    return sent


def test_messages_of_box_plots_are_not_broadcast(spark, messages_base):
    """region_kwh_box_stats starts from these rows."""
    assert not _sent_whole(spark, messages_base, messages_with_region)


def test_delivery_delays_are_not_broadcast(spark, messages_base):
    """The daily summaries of delivery delays start from these rows."""
    assert not _sent_whole(spark, messages_base, lambda s, b: with_region(s, b, messages(s, b).select("site_code", F.to_date("received_at").alias("day"), "lag_s")))
