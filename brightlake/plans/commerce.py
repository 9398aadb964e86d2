"""The daily run of orders and refunds: what arrived is merged into silver, and gold net revenue follows.

Tables:

- ``silver.orders``: the latest version of each order, divided by order id;
- ``bronze.refund_lines``: typed report lines, malformed ones kept, partitioned by the day they arrived;
- ``silver.refunds``: each refund once, partitioned by the day it was refunded;
- ``gold.net_revenue``: sales, refunds, net and running total, one row per day.

The dates to bring up to date in gold follow from the arrivals alone, not from
what a run changed.  A run that broke off anywhere is completed by running the
day again, and a further run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.lake import Lake, read_table, swap_table, write_table
from brightlake.plans.orders import OrderTable
from brightlake.plans.refunds import clean_refunds, parse_refund_lines, running_net
from brightlake.plans.sales import not_cancelled

REVENUE_COLUMNS = ["day", "gross", "refunds", "net", "cumulative_net"]


def day_of_report(lines: DataFrame) -> DataFrame:
    """Report lines with ``arrived_on``, the day in their path ``landing/refunds/<day>/<file>``."""
    return lines.withColumn("arrived_on", F.regexp_extract("file_name", r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1).try_cast("date"))


def _exists(lake: Lake, layer: str, name: str) -> bool:
    return lake.spark.catalog.tableExists(lake.qualified(layer, name))


def add_refunds(lake: Lake, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Land report lines in bronze and add refunds that silver lacks; returns the refunds in these lines.

    ``lines`` has all lines of each day it holds.  Whether a refund's order is
    known is told on reading, as the order may arrive later.
    """
    rows = parse_refund_lines(lines).join(
        day_of_report(lines.select("file_name").distinct()).withColumnRenamed("file_name", "source_file"), "source_file")
    write_table(lake, rows, "bronze", "refund_lines", mode="overwrite_partitions", partition_by=["arrived_on"])
    refunds = (clean_refunds(rows, orders).drop("order_known").withColumn("refunded_on", F.to_date("refunded_at"))).checkpoint()
    new = refunds
    if _exists(lake, "silver", "refunds"):
        # a redelivered report repeats its refunds unchanged, whatever the day
        new = refunds.join(read_table(lake, "silver", "refunds").select("refund_id"), "refund_id", "left_anti").checkpoint()
    write_table(lake, new, "silver", "refunds", mode="append", partition_by=["refunded_on"])
    return refunds


def refresh_revenue(lake: Lake, days: DataFrame) -> None:
    """Compute gold net revenue anew for ``days`` (one column, ``day``) and mend the running total behind them."""
    sales = (not_cancelled(OrderTable(lake).table.current()).select(F.to_date("placed_at").alias("day"), F.col("goods_total").alias("gross"))
             .join(days, "day", "left_semi").groupBy("day").agg(F.sum("gross").alias("gross")))
    refunds = (read_table(lake, "silver", "refunds").select(F.col("refunded_on").alias("day"), "amount")
               .join(days, "day", "left_semi").groupBy("day").agg(F.sum("amount").alias("refunds")))
    fresh = sales.join(refunds, "day", "full").select("day", "gross", "refunds")
    if _exists(lake, "gold", "net_revenue"):
        fresh = fresh.unionByName(read_table(lake, "gold", "net_revenue").join(days, "day", "left_anti").select("day", "gross", "refunds"))
    swap_table(lake, running_net(fresh).select(*REVENUE_COLUMNS), "gold", "net_revenue")


def take_in(lake: Lake, orders: DataFrame, lines: DataFrame) -> None:
    """Merge order versions and refund report lines, and refresh the gold dates that they bear on."""
    table = OrderTable(lake)
    if _exists(lake, "silver", table.name):
        table.merge(orders)
    else:
        table.initial_load(orders)
    refunds = add_refunds(lake, lines, orders)
    days = (orders.select(F.to_date("placed_at").alias("day")).unionByName(refunds.select(F.col("refunded_on").alias("day")))
            .filter("day IS NOT NULL").distinct().checkpoint())
    refresh_revenue(lake, days)


def run_day(lake: Lake, orders: DataFrame, lines: DataFrame, day: str) -> DataFrame:
    """Take in what arrived on ``day`` and return the gold table.

    An order version arrives when it is updated, a report line on the day in its path.
    """
    the_day = F.to_date(F.lit(day))
    arrived = day_of_report(lines).filter(F.col("arrived_on") == the_day).drop("arrived_on")
    take_in(lake, orders.filter(F.to_date("updated_at") == the_day), arrived)
    return read_table(lake, "gold", "net_revenue")
