"""Decoder for device JSON messages.

A message is usable when its payload parses as a JSON object with text ``site``, text
``meter`` and ``ts`` given as ISO-8601 UTC text or as epoch seconds.  Parsing runs on the JVM
through Spark's variant type, so the JSON type of each field (text or number) is known exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tablekit.functions.numbers import DECIMAL_TEXT
from tablekit.functions.text import norm_code
from tablekit.functions.time import epoch_seconds_to_ntz, iso_utc_to_ntz, micros_between
from tablekit.operators.cleaning import deduplicate

FLAT_COLUMNS = ["msg_id", "received_at", "device_id", "site_code", "meter", "ts", "kwh", "temp_c", "lag_s"]
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _parse_once(payload: Column) -> Column:
    """The payload parsed to a variant, inside a one-element array that the caller inlines.

    The generator is an optimizer barrier: later expressions read the parsed column instead of
    having the parse inlined into every field and condition (and re-run for each).
    """
    return F.array(F.struct(F.try_parse_json(payload).alias("_v")))


def decode_messages(raw: DataFrame) -> DataFrame:
    """Every raw row with its decoded fields and ``_reason`` (NULL when the payload is usable)."""
    x = raw.select("msg_id", "received_at", "device_id", "payload", F.inline(_parse_once(F.col("payload"))))
    v = F.col("_v")

    def num(path):
        return _json_type(v, path).rlike(_NUMBER_TYPE)

    ts_text = F.try_variant_get(v, "$.ts", "string")
    ts = (F.when(_json_type(v, "$.ts") == "STRING", iso_utc_to_ntz(ts_text))
          .when(num("$.ts"), epoch_seconds_to_ntz(F.try_variant_get(v, "$.ts", "double"))))
    kwh_text = F.trim(F.try_variant_get(v, "$.kwh", "string"))
    kwh = (F.when(num("$.kwh"), F.try_variant_get(v, "$.kwh", "double"))
           .when((_json_type(v, "$.kwh") == "STRING") & kwh_text.rlike(DECIMAL_TEXT), kwh_text.try_cast("double")))
    # The fields are read inside a second barrier.  Filters then use them as they are, and Spark goes on
    # taking the table to be as large as its file: a plain select that drops the variant would make it
    # look a hundred times smaller, small enough to be sent whole to every task of a join.
    decoded = x.select(F.inline(F.array(F.struct(
        "msg_id", "received_at", "device_id", "payload",
        v.isNotNull().alias("_parsed"), F.ltrim(F.col("payload")).startswith("{").alias("_object"),
        (_json_type(v, "$.site") == "STRING").alias("_site_text"),
        (_json_type(v, "$.meter") == "STRING").alias("_meter_text"),
        norm_code(F.try_variant_get(v, "$.site", "string")).alias("site_code"),
        norm_code(F.try_variant_get(v, "$.meter", "string")).alias("meter"),
        ts.alias("ts"), kwh.alias("kwh"),
        F.when(num("$.env.temp_c"), F.try_variant_get(v, "$.env.temp_c", "double")).alias("temp_c")))))
    reason = (F.when(~F.col("_parsed"), "invalid_json")
              .when(~F.col("_object"), "not_an_object")
              .when(~F.col("_site_text"), "site_not_text")
              .when(~F.col("_meter_text"), "meter_not_text")
              .when(F.col("ts").isNull(), "bad_ts"))
    return decoded.withColumn("_reason", reason).drop("_parsed", "_object", "_site_text", "_meter_text")


def first_delivery(df: DataFrame, key: str = "msg_id", order: str = "received_at") -> DataFrame:
    """Keep the earliest delivery of each key."""
    return deduplicate(df, [key], [order, "device_id"])


def flat_messages(raw: DataFrame) -> DataFrame:
    """One typed row per distinct msg_id with a usable payload, from its earliest delivery."""
    decoded = decode_messages(raw).where(F.col("_reason").isNull())
    slim = decoded.select("msg_id", "received_at", "device_id", "site_code", "meter", "ts", "kwh", "temp_c")
    first = first_delivery(slim)
    lag_us = micros_between(F.col("ts"), F.col("received_at"))
    return first.select(
        *FLAT_COLUMNS[:-1],
        F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_s"),
    )


def quarantined_messages(raw: DataFrame) -> DataFrame:
    """Raw rows whose payload is not usable, with the reason."""
    return decode_messages(raw).where(F.col("_reason").isNotNull()) \
        .select("msg_id", "received_at", "device_id", "payload", F.col("_reason").alias("reason"))
