"""Orders with the account that placed them, as it stood at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.operators.upsert import upsert, visible
from brightlake.plans.orders import order_latest
from brightlake.plans.sales import not_cancelled
from brightlake.plans.shoppers import SHOPPER_COLUMNS, feed_as_changes, shopper_history
from brightlake.session import read_source


def accounts_over_time(history: DataFrame) -> DataFrame:
    """The state of each account from one change to the next: ``user_id, since, until`` and ``account``.

    Changes may be committed in another order than they are numbered.  At any
    time, the one with the highest number so far counts; of equal numbers, the
    snapshot's does.  The window holds the few versions of one account.
    """
    version = F.struct("seq", (F.col("op") == "snapshot").alias("listed"), "op", "segment", "country_code")
    w = Window.partitionBy("user_id").orderBy("valid_from")
    # versions of the same moment see each other, and only the last of them lasts
    return history.select("user_id", F.col("valid_from").alias("since"), F.lead("valid_from").over(w).alias("until"),
                          F.max(version).over(w).alias("account"))


def order_accounts(orders: DataFrame, history: DataFrame, current: DataFrame, countries: DataFrame) -> DataFrame:
    """Every order not cancelled with its account's segment, country and region when it was placed.

    ``account_state`` is live, deleted, or none if there was no account yet.
    Only ``segment_now``, from the ``current`` accounts, changes with later
    account changes.
    """
    orders = not_cancelled(orders).select("order_id", "user_id", "placed_at", "goods_total")
    spans = accounts_over_time(history).withColumnRenamed("user_id", "owner")
    then = ((F.col("user_id") == F.col("owner")) & (F.col("since") <= F.col("placed_at"))
            & (F.col("until").isNull() | (F.col("placed_at") < F.col("until"))))
    state = F.when(F.col("account").isNull(), "none").when(F.col("account.op") == "d", "deleted").otherwise("live")
    live = lambda column: F.when(F.col("account_state") == "live", column)
    found = orders.join(spans, then, "left").withColumn("account_state", state)
    return (found.select("order_id", "user_id", "placed_at", "account_state", live(F.col("account.segment")).alias("segment"),
                         live(F.upper(F.trim("account.country_code"))).alias("country_code"), "goods_total")
            .join(countries.select("country_code", "region"), "country_code", "left")
            .join(current.select("user_id", F.col("segment").alias("segment_now")), "user_id", "left")
            .select("order_id", "user_id", "placed_at", "account_state", "segment", "country_code", "region", "segment_now", "goods_total"))


def order_account_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    snapshot, feed = read_source(spark, source_dir, "shoppers"), read_source(spark, source_dir, "shopper_cdc")
    current = visible(upsert(snapshot.select(*SHOPPER_COLUMNS), feed_as_changes(feed), ["user_id"], "version", deleted=F.col("op") == "d"))
    return order_accounts(order_latest(read_source(spark, source_dir, "shop_orders")), shopper_history(snapshot, feed), current,
                          read_source(spark, source_dir, "countries"))


# Orders with their account as it stood when they were placed, in SQL over the order, account and country tables.
ORDER_ACCOUNT_AS_OF_SQL = """
WITH v AS (
  SELECT user_id, version AS seq, 1 AS listed, 'snapshot' AS op, segment, country_code, updated_at AS since FROM shoppers
  UNION ALL
  SELECT DISTINCT user_id, seq, 0, op, CASE WHEN op <> 'd' THEN segment END, CASE WHEN op <> 'd' THEN country_code END, changed_at
  FROM shopper_cdc
), o AS (
  SELECT order_id, user_id, placed_at,
         CAST(list_sum(list_transform(lines, lambda l: CAST(l.quantity * l.unit_price * (1 - l.discount_pct) AS DECIMAL(20, 4))))
              AS DECIMAL(20, 4)) AS goods_total
  FROM (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
  WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled'
), a AS (
  SELECT o.*, v.op, v.segment, upper(trim(v.country_code)) AS country_code
  FROM o LEFT JOIN v ON v.user_id = o.user_id AND v.since <= o.placed_at
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.seq DESC NULLS LAST, v.listed DESC) = 1
), now AS (
  SELECT user_id, op, segment FROM v QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC, listed DESC) = 1
)
SELECT a.order_id, a.user_id, a.placed_at,
       CASE WHEN a.op IS NULL THEN 'none' WHEN a.op = 'd' THEN 'deleted' ELSE 'live' END AS account_state,
       a.segment, a.country_code, c.region, CASE WHEN now.op <> 'd' THEN now.segment END AS segment_now, a.goods_total
FROM a LEFT JOIN countries c ON c.country_code = a.country_code LEFT JOIN now ON now.user_id = a.user_id
"""
