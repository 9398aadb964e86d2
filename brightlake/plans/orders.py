"""Silver orders: the latest version of every order, and incremental merges into it.

The order service exports one row per order version; an order's lines are the
same in every version.  Silver keeps one row per order: its highest version,
status and country normalised, with line counts and the exact goods total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightlake.functions.money import lines_total, lines_units
from brightlake.lake import KeyedTable, Lake, run_lake
from brightlake.session import read_source

ORDER_COLUMNS = [
    "order_id", "version", "versions", "user_id", "status", "placed_at", "updated_at", "channel",
    "ship_country", "shipping_fee", "coupon_code", "line_count", "units", "goods_total",
]
_ROW_FIELDS = ["version", "user_id", "status", "placed_at", "updated_at", "channel", "ship_country",
               "shipping_fee", "coupon_code", "lines"]
# the silver table also keeps every version number seen, so that a merge can
# count distinct versions without rereading old exports
_SEEN = "seen_versions"


def normalise_order_rows(orders: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased; ship country trimmed and upper-cased."""
    return (orders.withColumn("status", F.lower(F.trim("status")))
            .withColumn("ship_country", F.upper(F.trim("ship_country"))))


def _finish(latest: DataFrame) -> DataFrame:
    """Derived columns of a one-row-per-order frame that holds ``lines`` and the seen versions."""
    return latest.select(
        "order_id", F.col("version").cast("int"), F.size(_SEEN).cast("int").alias("versions"), "user_id",
        "status", "placed_at", "updated_at", "channel", "ship_country", "shipping_fee", "coupon_code",
        F.size("lines").cast("int").alias("line_count"), lines_units(F.col("lines")).alias("units"),
        lines_total(F.col("lines")).alias("goods_total"), "lines", _SEEN,
    )


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per order: its highest version and the set of versions seen.

    A single aggregation keyed by order_id: ``max_by`` keeps the newest row and
    ``collect_set`` the handful of version numbers, both combined map-side.
    Repeated exports are identical, so which copy wins does not matter.
    """
    rows = normalise_order_rows(orders)
    return (rows.groupBy("order_id")
            .agg(F.max_by(F.struct(*_ROW_FIELDS), F.col("version")).alias("_r"),
                 F.array_sort(F.collect_set(F.col("version").cast("int"))).alias(_SEEN))
            .select("order_id", "_r.*", _SEEN))


def order_latest(orders: DataFrame) -> DataFrame:
    """Current state of every order with versions, line count, units and goods total."""
    return _finish(latest_versions(orders))


def order_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_latest(read_source(spark, source_dir, "shop_orders")).select(*ORDER_COLUMNS)


def merge_orders(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge new order versions into a silver orders frame (with lines and seen versions).

    A change replaces the stored order only when its version is higher; the
    stored row wins ties, so repeated or stale rows change nothing, and a
    reapplied batch leaves the result as it was.  Unknown orders are inserted.
    """
    incoming = latest_versions(changes).withColumn("_stored", F.lit(0))
    stored = current.select("order_id", *_ROW_FIELDS, _SEEN).withColumn("_stored", F.lit(1))
    both = stored.unionByName(incoming)
    merged = (both.groupBy("order_id")
              .agg(F.max_by(F.struct(*_ROW_FIELDS), F.struct("version", "_stored")).alias("_r"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list(_SEEN)))).alias(_SEEN))
              .select("order_id", "_r.*", _SEEN))
    return _finish(merged)


class OrderTable:
    """The silver orders table under a lake; a merge rewrites only the parts that its orders fall into."""

    name = "orders"

    def __init__(self, lake: Lake):
        self.table = KeyedTable(lake, "silver", self.name, "order_id")

    def initial_load(self, orders: DataFrame) -> None:
        self.table.create(order_latest(orders))

    def merge(self, changes: DataFrame) -> list[int]:
        """Merge new versions and return the numbers of the parts rewritten."""
        return self.table.merge(changes, merge_orders)

    def read(self) -> DataFrame:
        return self.table.current().select(*ORDER_COLUMNS)


def upsert_orders(spark: SparkSession, initial: DataFrame, batches: list[DataFrame],
                  lake: Lake | None = None) -> DataFrame:
    """Load ``initial`` into silver orders, merge each batch in turn, return the table."""
    table = OrderTable(lake or run_lake(spark, "orders"))
    table.initial_load(initial)
    for batch in batches:
        table.merge(batch)
    return table.read()


STATUSES = ["paid", "shipped", "delivered", "cancelled", "returned"]


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Per order: when it first reached each status and hours from placement to pay, ship, deliver."""
    rows = normalise_order_rows(orders)
    firsts = [F.min(F.when(F.col("status") == s, F.col("updated_at"))).alias(f"{s}_at") for s in STATUSES]
    agg = rows.groupBy("order_id").agg(
        F.max_by(F.struct("placed_at", "status"), F.col("version")).alias("_last"), *firsts)

    def hours(col: str):
        return ((F.unix_micros(col) - F.unix_micros("placed_at")) / F.lit(3.6e9)).cast("double")

    flat = agg.select("order_id", F.col("_last.placed_at").alias("placed_at"), *[f"{s}_at" for s in STATUSES],
                      F.col("_last.status").alias("final_status"))
    return flat.select(
        "order_id", "placed_at", *[f"{s}_at" for s in STATUSES],
        hours("paid_at").alias("hours_to_pay"), hours("shipped_at").alias("hours_to_ship"),
        hours("delivered_at").alias("hours_to_deliver"), "final_status",
    )


def order_fulfilment_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_fulfilment_times(read_source(spark, source_dir, "shop_orders"))


# The current state of every order, stated in SQL over the order export.
ORDER_LATEST_SQL = """
SELECT o.order_id, CAST(o.version AS INTEGER) AS version, CAST(v.versions AS INTEGER) AS versions, o.user_id,
       lower(trim(o.status)) AS status, o.placed_at, o.updated_at, o.channel,
       upper(trim(o.ship_country)) AS ship_country, o.shipping_fee, o.coupon_code,
       CAST(len(o.lines) AS INTEGER) AS line_count,
       CAST(list_sum(list_transform(o.lines, lambda l: l.quantity)) AS BIGINT) AS units,
       CAST(list_sum(list_transform(o.lines, lambda l: CAST(l.quantity * l.unit_price * (1 - l.discount_pct)
                                                          AS DECIMAL(20, 4)))) AS DECIMAL(20, 4)) AS goods_total
FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1) o
JOIN (SELECT order_id, COUNT(DISTINCT version) AS versions FROM shop_orders GROUP BY order_id) v
  ON v.order_id = o.order_id
"""

# When each order first reached each status, and the hours to pay, ship and deliver.
ORDER_FULFILMENT_TIMES_SQL = """
WITH o AS (SELECT *, lower(trim(status)) AS s FROM shop_orders),
f AS (SELECT order_id, arg_max(placed_at, version) AS placed_at,
             MIN(updated_at) FILTER (WHERE s = 'paid') AS paid_at,
             MIN(updated_at) FILTER (WHERE s = 'shipped') AS shipped_at,
             MIN(updated_at) FILTER (WHERE s = 'delivered') AS delivered_at,
             MIN(updated_at) FILTER (WHERE s = 'cancelled') AS cancelled_at,
             MIN(updated_at) FILTER (WHERE s = 'returned') AS returned_at,
             arg_max(s, version) AS final_status
      FROM o GROUP BY 1)
SELECT order_id, placed_at, paid_at, shipped_at, delivered_at, cancelled_at, returned_at,
       (epoch_us(paid_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_pay,
       (epoch_us(shipped_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_ship,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3.6e9 AS hours_to_deliver, final_status
FROM f
"""
