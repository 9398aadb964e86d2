"""Refunds: provider report lines landed in bronze, cleaned into silver, measured in gold.

Two payment providers drop refund reports into the landing folder: one as CSV
with a header, the other as JSON lines.  Bronze keeps one row per data line,
typed by a fixed schema, with every malformed line kept whole in
``corrupt_record``.  Silver keeps each refund once (resent files repeat whole
reports) and marks whether its order is known.  Every step is a projection,
an aggregation or a join on keys; no line passes through Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.functions import json_kinds as J
from brightlake.lake import Lake, read_table, run_lake, write_table
from brightlake.plans.orders import normalise_order_rows, order_latest
from brightlake.plans.sales import not_cancelled, sales_facts
from brightlake.session import read_source

REFUND_FIELDS = ["refund_id", "order_id", "amount", "reason", "refunded_at"]
BRONZE_REFUND_COLUMNS = ["source_file", "line_no", *REFUND_FIELDS, "corrupt_record"]
SILVER_REFUND_COLUMNS = [*REFUND_FIELDS, "provider", "order_known"]
AMOUNT_TYPE = "decimal(12,2)"
# the CSV header the first provider writes
CSV_HEADER = "refund_id,order_id,amount,reason,refunded_at"
# a plain decimal number, and an ISO-8601 UTC instant ending in Z
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
# a marker no report contains, so an empty CSV field stays an empty string and only missing fields are null
_NO_NULL = "\u0000"


def _csv_fields(line: Column) -> Column:
    """The five report fields of a CSV line as text, plus a sixth that is non-null when there are too many."""
    schema = "f1 STRING, f2 STRING, f3 STRING, f4 STRING, f5 STRING, f6 STRING"
    return F.from_csv(line, schema, {"quote": '"', "escape": '"', "nullValue": _NO_NULL,
                                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                                     "mode": "PERMISSIVE"})


def _json_text(v: Column, path: str, *kinds: str) -> tuple[Column, Column]:
    """(text of the field when its JSON kind is one of ``kinds``, whether it is present with another kind)."""
    sub = J.field(v, path)
    kind = J.kind_of(sub)
    ok = kind.isin(*kinds)
    return F.when(ok, F.try_variant_get(sub, "$", "string")), sub.isNotNull() & ~ok & (kind != "VOID")


def parse_refund_lines(lines: DataFrame) -> DataFrame:
    """Type landed report lines; one row per line that is neither blank nor a CSV header.

    ``lines`` has ``file_name``, ``line_no`` and ``line``.  A trailing carriage
    return and a leading byte-order mark are removed first.  A line that does
    not parse, has another set of fields, or holds a field of the wrong type
    keeps its text in ``corrupt_record`` and has every typed field null.  In
    JSON an explicit null is a value, not an error.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    is_csv = F.col("file_name").endswith(".csv")
    staged = (lines.select(F.col("file_name").alias("source_file"), F.col("line_no").cast("int"),
                           text.alias("_line"), is_csv.alias("_csv"))
              .filter((F.trim("_line") != "") & ~(F.col("_csv") & (F.col("_line") == CSV_HEADER))))
    staged = J.with_json_object(staged.withColumn("_c", F.when(F.col("_csv"), _csv_fields(F.col("_line")))),
                                F.when(~F.col("_csv"), F.col("_line")), "_v")
    c, v = F.col("_c"), F.col("_v")
    j_id, j_id_bad = _json_text(v, "$.refund_id", J.STRING_KIND)
    j_order, j_order_bad = _json_text(v, "$.order_id", J.INTEGER_KIND)
    j_reason, j_reason_bad = _json_text(v, "$.reason", J.STRING_KIND)
    j_time, j_time_bad = _json_text(v, "$.refunded_at", J.STRING_KIND)
    amount_sub = J.field(v, "$.amount")
    amount_kind = J.kind_of(amount_sub)
    amount_text = F.try_variant_get(amount_sub, "$", "string")
    # a JSON number, or JSON text holding a plain decimal
    j_amount_ok = J.is_number_kind(amount_kind) | ((amount_kind == J.STRING_KIND) & amount_text.rlike(PLAIN_DECIMAL))
    j_amount = F.when(J.is_number_kind(amount_kind) | (amount_kind == J.STRING_KIND), amount_text)
    j_amount_bad = amount_sub.isNotNull() & (amount_kind != "VOID") & ~F.coalesce(j_amount_ok, F.lit(False))
    j_keys_ok = F.array_sort(F.json_object_keys(F.col("_line"))) == F.array(*[F.lit(k) for k in sorted(REFUND_FIELDS)])

    fields = staged.select(
        "source_file", "line_no", "_line",
        F.when(F.col("_csv"), c["f5"].isNotNull() & c["f6"].isNull())
        .otherwise(v.isNotNull() & F.coalesce(j_keys_ok, F.lit(False))
                   & ~(j_id_bad | j_order_bad | j_amount_bad | j_reason_bad | j_time_bad)).alias("_shape_ok"),
        F.when(F.col("_csv"), c["f1"]).otherwise(j_id).alias("_id"),
        F.when(F.col("_csv"), c["f2"]).otherwise(j_order).alias("_order"),
        F.when(F.col("_csv"), c["f3"]).otherwise(j_amount).alias("_amount"),
        F.when(F.col("_csv"), c["f3"].rlike(PLAIN_DECIMAL)).otherwise(j_amount_ok).alias("_amount_ok"),
        F.when(F.col("_csv"), c["f4"]).otherwise(j_reason).alias("_reason"),
        F.when(F.col("_csv"), c["f5"]).otherwise(j_time).alias("_time"),
    )
    order_id = F.when(F.col("_order").rlike(r"^-?[0-9]+$"), F.col("_order").try_cast("bigint"))
    amount = F.when(F.col("_amount_ok"), F.col("_amount").try_cast(AMOUNT_TYPE))
    refunded_at = F.when(F.col("_time").rlike(ISO_UTC), F.col("_time").try_cast("timestamp"))
    # every present value must convert; in CSV every field is present
    converts = ((F.col("_order").isNull() | order_id.isNotNull())
                & (F.col("_amount").isNull() | amount.isNotNull())
                & (F.col("_time").isNull() | refunded_at.isNotNull()))
    good = F.coalesce(F.col("_shape_ok") & converts, F.lit(False))

    def keep(col: Column) -> Column:
        return F.when(F.col("_good"), col)

    return fields.withColumn("_good", good).select(
        "source_file", "line_no",
        keep(F.col("_id")).alias("refund_id"), keep(order_id).alias("order_id"),
        keep(amount).alias("amount"), keep(F.col("_reason")).alias("reason"),
        keep(refunded_at).alias("refunded_at"),
        F.when(~F.col("_good"), F.col("_line")).alias("corrupt_record"),
    )


def ingest_refund_lines(lake: Lake, lines: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Append one batch of landed lines to the bronze refunds table and return that batch's rows."""
    batch_id = batch_id or uuid.uuid4().hex
    batch = parse_refund_lines(lines).withColumn("batch_id", F.lit(batch_id))
    write_table(lake, batch, "bronze", "refunds", mode="append")
    return read_table(lake, "bronze", "refunds").filter(F.col("batch_id") == batch_id).select(*BRONZE_REFUND_COLUMNS)


def refund_file_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_refund_lines(run_lake(spark, "refunds"), read_source(spark, source_dir, "landed_files"))


def provider_of(source_file: Column) -> Column:
    """Provider name from a report path ``.../<provider>-<nnn>[-resent].<ext>``."""
    return F.regexp_extract(source_file, r"([^/]+)-[0-9]+(-resent)?\.[A-Za-z]+$", 1)


def clean_refunds(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per refund id from well-formed lines, taken from the smallest source file name.

    Copies in resent files are equal, so the choice only makes the result
    stable.  ``min_by`` is one map-side combined aggregation by refund id.
    ``order_known`` comes from a left join to the distinct order ids.
    """
    ok = bronze.filter(F.col("corrupt_record").isNull())
    first = (ok.groupBy("refund_id")
             .agg(F.min_by(F.struct(*REFUND_FIELDS[1:], "source_file"), F.col("source_file")).alias("_r"))
             .select("refund_id", "_r.*"))
    known = orders.select("order_id").distinct().withColumn("order_known", F.lit(True))
    return (first.join(known, "order_id", "left")
            .select(*REFUND_FIELDS, provider_of(F.col("source_file")).alias("provider"),
                    F.coalesce("order_known", F.lit(False)).alias("order_known")))


def refund_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_refunds(parse_refund_lines(read_source(spark, source_dir, "landed_files")),
                         read_source(spark, source_dir, "shop_orders"))


def refund_clean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the silver refunds table; return it as stored."""
    lake = run_lake(spark, "refunds")
    write_table(lake, refund_clean(spark, source_dir), "silver", "refunds")
    return read_table(lake, "silver", "refunds").select(*SILVER_REFUND_COLUMNS)


def refund_rate_daily(latest: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order date: orders, refunded orders, goods value, refunded amount and refund rate.

    Refunds are summed per order before the join, so the join is one row per
    refunded order against one row per order.
    """
    per_order = (refunds.filter(F.col("order_known")).groupBy("order_id")
                 .agg(F.sum("amount").alias("_refunded")))
    orders = not_cancelled(latest).select("order_id", F.to_date("placed_at").alias("order_date"),
                                                 "goods_total")
    daily = (orders.join(per_order, "order_id", "left").groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("orders"), F.count("_refunded").alias("refunded_orders"),
                  F.sum("goods_total").alias("goods_total"), F.sum("_refunded").alias("refunded")))
    return daily.select(
        "order_date", F.col("orders").cast("bigint"), F.col("refunded_orders").cast("bigint"),
        F.col("goods_total").cast("decimal(28,4)"), F.coalesce("refunded", F.lit(0)).cast("decimal(28,2)")
        .alias("refunded"), (F.col("refunded_orders") / F.col("orders")).alias("refund_rate"))


def refund_rate_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_rate_daily(order_latest(read_source(spark, source_dir, "shop_orders")),
                             refund_clean(spark, source_dir))


def running_net(days: DataFrame) -> DataFrame:
    """``day, gross, refunds`` (one row per day, null for none) with their net and its running total."""
    days = days.select("day", F.coalesce("gross", F.lit(0)).cast("decimal(28,4)").alias("gross"),
                       F.coalesce("refunds", F.lit(0)).cast("decimal(28,2)").alias("refunds"))
    days = days.withColumn("net", (F.col("gross") - F.col("refunds")).cast("decimal(28,4)"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cumulative_net", F.sum("net").over(running).cast("decimal(28,4)"))


def net_revenue_daily(facts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Gross sales by order date, refunds by refund date, the net and its running total.

    Both sides are reduced to one row per day before the outer join; the
    running total's window then holds one row per calendar day, so its single
    ordered partition stays small however large the sales are.
    """
    gross = facts.groupBy(F.col("order_date").alias("day")).agg(F.sum("net").alias("gross"))
    out = (refunds.groupBy(F.to_date("refunded_at").alias("day")).agg(F.sum("amount").alias("refunds"))
           .filter(F.col("day").isNotNull()))
    return running_net(gross.filter(F.col("day").isNotNull()).join(out, "day", "full"))


def net_revenue_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return net_revenue_daily(sales_facts(spark, source_dir), refund_clean(spark, source_dir))


#: How far refunds may pass an order's value, as cents are rounded for each line.
ROUNDING = "0.05"


def match_refunds(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order with a refund due or paid, and the first ``finding`` that applies.

    A refund is due for a returned order, and for a cancelled one that had been
    paid.  ``unknown_order``: refunded, but not in ``orders``; ``missing``: due but
    not paid; ``not_due``; ``excess``: above the order's value; else ``settled``.
    """
    paid = normalise_order_rows(orders).groupBy("order_id").agg(F.max(F.col("status").eqNullSafe("paid")).alias("was_paid"))
    due = F.col("status").eqNullSafe("returned") | (F.col("status").eqNullSafe("cancelled") & F.col("was_paid"))
    known = (order_latest(orders).select("order_id", "status", "goods_total").join(paid, "order_id")
             .select("order_id", "status", "goods_total", due.alias("due")))
    per_order = refunds.groupBy("order_id").agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount").alias("refunded"))
    rows = known.join(per_order, "order_id", "full").filter(F.col("due") | F.col("refunds").isNotNull())
    finding = (F.when(F.col("due").isNull(), "unknown_order").when(F.col("refunds").isNull(), "missing").when(~F.col("due"), "not_due")
               .when(F.col("refunded") > F.col("goods_total") + F.lit(ROUNDING).cast("decimal(4,2)"), "excess").otherwise("settled"))
    return rows.select("order_id", "status", F.col("goods_total").cast("decimal(20,4)").alias("goods_total"),
                       F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
                       F.coalesce("refunded", F.lit(0)).cast("decimal(28,2)").alias("refunded"), finding.alias("finding"))


def refund_order_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refunds owed, paid without cause, too high or for unknown orders."""
    return match_refunds(read_source(spark, source_dir, "shop_orders"), refund_clean(spark, source_dir))


def refund_reasons_daily(refunds: DataFrame) -> DataFrame:
    """Per refund date and reason (trimmed, inner spaces collapsed, lower-cased): refunds, amount, known orders."""
    reason = F.lower(F.trim(F.regexp_replace(F.col("reason"), r"\s+", " ")))
    return (refunds.select(F.to_date("refunded_at").alias("refund_date"), reason.alias("reason"), "amount",
                           "order_known")
            .groupBy("refund_date", "reason")
            .agg(F.count(F.lit(1)).cast("bigint").alias("refunds"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("refunded"),
                 F.count_if("order_known").cast("bigint").alias("known_orders")))


def refund_reasons_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return refund_reasons_daily(refund_clean(spark, source_dir))
