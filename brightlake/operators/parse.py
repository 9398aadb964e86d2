"""Typing clickstream message bodies into event columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.functions import json_kinds as J

PARSED_COLUMNS = [
    "topic_partition", "topic_offset", "enqueued_at", "body_ok", "event_id", "event_type", "ts",
    "user_id", "anonymous_id", "product_id", "quantity", "value", "order_id", "search_query",
    "utm_source", "utm_campaign", "device_type", "app_version", "event_date",
]

#: Where the body holds each field.
_PATHS = {
    **{c: f"$.{c}" for c in ("event_id", "event_type", "ts", "user_id", "anonymous_id", "product_id", "quantity", "value",
                             "order_id", "search_query")},
    "utm_source": "$.utm.source", "utm_campaign": "$.utm.campaign",
    "device_type": "$.device.type", "app_version": "$.device.app_version",
}

# ISO-8601 date and time with a Z or +hh:mm / -hh:mm offset; date-only text is not a time
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# epoch milliseconds representable as a Spark timestamp (years 1 to 9999)
EPOCH_MS_MIN = -62135596800000
EPOCH_MS_MAX = 253402300799999


def parse_clicks(bronze: DataFrame) -> DataFrame:
    """One typed row per bronze message; bad fields become null, bad bodies are flagged.

    ``body_ok`` is true when the raw bytes are valid UTF-8 holding a JSON
    object.  The body is parsed once into a VARIANT.  Each field is taken out of
    it once, in a projection of its own, before its kind and value are read:
    Spark repeats an expression that stands in several branches.
    """
    text = F.col("raw").cast("string")
    sub = {name: F.col(f"_{name}") for name in _PATHS}
    as_text = lambda name: F.try_variant_get(sub[name], "$", "string")
    kind = {name: F.col(f"_{name}_kind") for name in ("ts", "user_id", "value")}
    ts_ms = F.try_variant_get(sub["ts"], "$", "bigint")
    ts = (
        F.when((kind["ts"] == J.STRING_KIND) & F.col("_ts_text").rlike(ISO_INSTANT),
               F.expr("try_cast(_ts_text AS TIMESTAMP)"))
        .when((kind["ts"] == J.INTEGER_KIND) & ts_ms.between(EPOCH_MS_MIN, EPOCH_MS_MAX), F.timestamp_millis(ts_ms))
    )
    user_id = (
        F.when(kind["user_id"] == J.INTEGER_KIND, F.try_variant_get(sub["user_id"], "$", "bigint"))
        .when((kind["user_id"] == J.STRING_KIND) & F.col("_user_id_text").rlike(r"^[0-9]+$"),
              F.expr("try_cast(_user_id_text AS BIGINT)"))
    )
    value = (
        F.when(J.is_number_kind(kind["value"]), F.try_variant_get(sub["value"], "$", "decimal(18,2)"))
        .when(kind["value"] == J.STRING_KIND, F.expr("try_cast(trim(_value_text) AS DECIMAL(18,2))"))
    )
    etype = F.col("_event_type_text")

    ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    position = ["topic_partition", "topic_offset", "enqueued_at"]
    fields = (
        J.with_json_object(bronze.select(*position, "raw"), F.when(ok, text), "_v")
        .select(*position, F.col("_v").isNotNull().alias("body_ok"),
                *[J.field(F.col("_v"), path).alias(f"_{name}") for name, path in _PATHS.items()])
    )
    staged = fields.withColumns(
        {f"_{name}_kind": J.kind_of(sub[name]) for name in kind} | {f"_{name}_text": as_text(name) for name in kind}
        | {"_event_type_text": F.lower(F.trim(J.as_string(sub["event_type"])))})
    out = staged.select(
        *position, "body_ok",
        J.as_integer(sub["event_id"]).alias("event_id"),
        F.when(etype != "", etype).alias("event_type"),
        ts.alias("ts"),
        user_id.alias("user_id"),
        J.as_string(sub["anonymous_id"]).alias("anonymous_id"),
        J.as_integer(sub["product_id"]).alias("product_id"),
        J.as_integer(sub["quantity"], "int").alias("quantity"),
        value.alias("value"),
        J.as_integer(sub["order_id"]).alias("order_id"),
        *[J.as_string(sub[name]).alias(name) for name in ("search_query", "utm_source", "utm_campaign", "device_type", "app_version")],
    )
    return out.withColumn("event_date", F.to_date("ts"))
