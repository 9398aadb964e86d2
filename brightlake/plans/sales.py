"""Silver sales facts and the gold commerce measures built on them.

A sales fact is one line of an order that was not cancelled, with the order
date, the shopper's segment, the shipping country's region and the product's
title and category.  Money stays exact (decimals) up to the final ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brightlake.functions.money import NET_TYPE, TOTAL_TYPE, line_net
from brightlake.functions.text import clean_category
from brightlake.lake import Lake, read_table, run_lake, write_table
from brightlake.operators.enrich import enrich
from brightlake.operators.ranking import with_rank
from brightlake.plans.orders import ORDER_LATEST_SQL, order_latest
from brightlake.plans.silver import SILVER_EVENTS_SQL
from brightlake.session import read_source

SALES_COLUMNS = [
    "order_id", "line_no", "order_date", "user_id", "segment", "ship_country", "region", "product_id",
    "title", "category", "quantity", "unit_price", "discount_pct", "net",
]
AS_OF = "2026-03-31"


def not_cancelled(orders: DataFrame) -> DataFrame:
    return orders.filter(~F.col("status").eqNullSafe("cancelled"))


def build_sales_facts(latest: DataFrame, shoppers: DataFrame, products: DataFrame,
                      countries: DataFrame) -> DataFrame:
    """One row per line of every order not cancelled, enriched and priced.

    Lines are exploded inside each order row (no shuffle); the three
    dimension joins are left joins on unique keys, so every line stays once.
    Spark chooses broadcast or shuffle per dimension from its size.
    """
    lines = (not_cancelled(latest)
             .select("order_id", "user_id", F.to_date("placed_at").alias("order_date"), "ship_country",
                     F.explode("lines").alias("l"))
             .select("order_id", F.col("l.line_no").alias("line_no"), "order_date", "user_id", "ship_country",
                     F.col("l.product_id").alias("product_id"), F.col("l.quantity").alias("quantity"),
                     F.col("l.unit_price").alias("unit_price"), F.col("l.discount_pct").alias("discount_pct")))
    reg = countries.select(F.col("country_code").alias("ship_country"), "region")
    prod = products.select("product_id", "title", clean_category(F.col("category")).alias("category"))
    return (enrich(lines, shoppers, "user_id", ["segment"], spread_by="order_id").join(reg, "ship_country", "left").join(prod, "product_id", "left")
            .withColumn("net", line_net(F.col("quantity"), F.col("unit_price"), F.col("discount_pct")))
            .select(*SALES_COLUMNS))


def sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales facts plan over the landed order, shopper, product and country exports."""
    return build_sales_facts(order_latest(read_source(spark, source_dir, "shop_orders")),
                             read_source(spark, source_dir, "shoppers"),
                             read_source(spark, source_dir, "products"),
                             read_source(spark, source_dir, "countries"))


def write_sales(lake: Lake, facts: DataFrame) -> DataFrame:
    """Write the silver sales table partitioned by order_date and read it back.

    Rows are range-partitioned by (order_date, order_id) first, so each task
    writes files for one or two dates instead of one file per date per task.
    """
    write_table(lake, facts.repartitionByRange("order_date", "order_id"), "silver", "sales",
                partition_by=["order_date"])
    return read_table(lake, "silver", "sales").select(*SALES_COLUMNS)


def sales_facts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_sales(run_lake(spark, "sales"), sales_facts(spark, source_dir))


def per_order(facts: DataFrame, *keys: str) -> DataFrame:
    """Sales facts reduced to one row per order (with ``keys``): net and units.

    Every order has one user, date and country, so later distinct-order counts
    become plain row counts over this much smaller frame.
    """
    return facts.groupBy("order_id", *keys).agg(
        F.sum("net").alias("net"), F.sum(F.col("quantity").cast("bigint")).alias("units"))


def customer_kpis(shoppers: DataFrame, facts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per shopper: distinct orders, net spend, first and last order date, days since the last."""
    day = F.to_date(F.lit(as_of))
    orders = per_order(facts.filter(F.col("user_id").isNotNull() & (F.col("order_date") <= day)),
                       "user_id", "order_date")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net_spend"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return (shoppers.select("user_id").join(per_user, "user_id", "left")
            .select("user_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("net_spend", F.lit(0)).cast(TOTAL_TYPE).alias("net_spend"),
                    "first_order_date", "last_order_date",
                    F.datediff(day, "last_order_date").cast("int").alias("days_since_last")))


def customer_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_kpis(read_source(spark, source_dir, "shoppers"), sales_facts(spark, source_dir))


def top_products(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by net revenue, in scope 'all' and in each category; ties to the lower id.

    ``row_number() <= k`` per scope is planned with a partial group limit, so
    each task forwards at most ``k`` rows per scope to the final ranking.
    """
    per_product_order = (facts.filter(F.col("product_id").isNotNull())
                         .groupBy("product_id", "category", "order_id")
                         .agg(F.sum("net").alias("_net"), F.sum(F.col("quantity").cast("bigint")).alias("_units")))
    per_product = per_product_order.groupBy("product_id", "category").agg(
        F.sum("_net").alias("net_revenue"), F.sum("_units").alias("units"), F.count(F.lit(1)).alias("orders"))
    scoped = (per_product.withColumn("scope", F.lit("all"))
              .unionByName(per_product.filter(F.col("category").isNotNull()).withColumn("scope", F.col("category"))))
    w = Window.partitionBy("scope").orderBy(F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc())
    return (scoped.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("scope", F.col("rank").cast("int"), "product_id",
                    F.col("net_revenue").cast(TOTAL_TYPE), F.col("units").cast("bigint"),
                    F.col("orders").cast("bigint")))


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products(sales_facts(spark, source_dir))


def sales_rollup(facts: DataFrame) -> DataFrame:
    """Net revenue, units, orders and average order value by region > country > date, with subtotals.

    ``level`` counts the rolled-up columns, so a real null region (an unlisted
    country) is never mistaken for a subtotal.
    """
    orders = per_order(facts, "region", "ship_country", "order_date")
    agg = orders.rollup("region", "ship_country", "order_date").agg(
        F.sum("net").alias("net_revenue"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"),
        (F.grouping("region") + F.grouping("ship_country") + F.grouping("order_date")).alias("level"))
    return agg.select("region", "ship_country", "order_date", F.col("level").cast("int"),
                      F.col("net_revenue").cast(TOTAL_TYPE), F.col("units").cast("bigint"),
                      F.col("orders").cast("bigint"),
                      F.try_divide(F.col("net_revenue").cast("double"), F.col("orders")).alias("avg_order_value"))


def sales_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup(sales_facts(spark, source_dir))


def coupon_usage(latest: DataFrame) -> DataFrame:
    """Orders, shoppers and net sales per coupon code, compared trimmed and upper-cased.

    An order's net sales are its goods total (the sum of its lines' nets), so
    no line is exploded.
    """
    code = F.upper(F.trim("coupon_code"))
    orders = not_cancelled(latest).select("order_id", "user_id", "goods_total", code.alias("code"))
    orders = orders.filter(F.col("code").isNotNull() & (F.col("code") != ""))
    return orders.groupBy("code").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("users"),
        F.sum("goods_total").cast(TOTAL_TYPE).alias("net_sales"),
    ).select("code", F.col("orders").cast("bigint"), F.col("users").cast("bigint"), "net_sales")


def coupon_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return coupon_usage(order_latest(read_source(spark, source_dir, "shop_orders")))


def rfm_scores(facts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 for every shopper with orders.

    score = 1 + floor(5 * (r - 1) / n) where r is the rank from the worst value
    with ties sharing the lowest rank; ranks come from a range-parallel global
    rank, not a single-task window.
    """
    orders = per_order(facts.filter(F.col("user_id").isNotNull()), "user_id", "order_date")
    users = orders.groupBy("user_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.max("order_date")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("net").cast(TOTAL_TYPE).alias("monetary"))
    users = with_rank(users, "recency_days", "_r", descending=True)
    users = with_rank(users, "frequency", "_f")
    users = with_rank(users, "monetary", "_m")

    def score(r: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.col(f"{r}_n"))).cast("int")

    out = users.select("user_id", "recency_days", "frequency", "monetary",
                       score("_r").alias("r_score"), score("_f").alias("f_score"), score("_m").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(sales_facts(spark, source_dir))


def revenue_running_totals(facts: DataFrame) -> DataFrame:
    """Per region and order date: net sales, running total and trailing seven-day average.

    The windows run over the (region, date) totals, a few rows per region and
    day, never over order lines.
    """
    daily = facts.groupBy("region", "order_date").agg(F.sum("net").alias("net_sales"))
    daily = daily.withColumn("_day", F.unix_date("order_date"))
    running = Window.partitionBy("region").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = Window.partitionBy("region").orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        "region", "order_date", F.col("net_sales").cast(TOTAL_TYPE),
        F.sum("net_sales").over(running).cast(TOTAL_TYPE).alias("running_total"),
        (F.sum("net_sales").over(trailing).cast("double") / 7.0).alias("avg_7d"))


def revenue_running_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_running_totals(sales_facts(spark, source_dir))


MIN_TOGETHER = 3


def basket_affinity(facts: DataFrame, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Co-order counts and lift of every product pair found together in at least ``min_together`` orders.

    A pair can only reach the threshold when both products do, so products in
    fewer orders are dropped before pairing.  Pairs are formed inside each
    order's own product array, one product at a time (no self-join), and
    counted with a map-side combined aggregation.
    """
    items = facts.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    n_orders = facts.agg(F.count_distinct("order_id").alias("_n")).withColumn("_one", F.lit(1))
    product_orders = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = product_orders.filter(F.col("orders") >= min_together).select("product_id")
    baskets = (items.join(frequent, "product_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("_items")))
    pairs = (baskets.select("_items", F.explode("_items").alias("product_a"))
             .select("product_a", F.explode(F.filter("_items", lambda b: b > F.col("product_a"))).alias("product_b")))
    together = (pairs.groupBy("product_a", "product_b")
                .agg(F.count(F.lit(1)).alias("together"))
                .filter(F.col("together") >= min_together))
    oa = product_orders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = product_orders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (together.join(oa, "product_a").join(ob, "product_b")
            .withColumn("_one", F.lit(1)).join(F.broadcast(n_orders), "_one")
            .select("product_a", "product_b", F.col("together").cast("bigint"),
                    F.col("orders_a").cast("bigint"), F.col("orders_b").cast("bigint"),
                    (F.col("together").cast("double") * F.col("_n")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def basket_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_affinity(sales_facts(spark, source_dir))


def product_conversion(products: DataFrame, events: DataFrame, facts: DataFrame) -> DataFrame:
    """Per catalog product: views, viewing devices, cart adds, units ordered and view-to-cart rate.

    Views are first reduced per (product, device), which absorbs the few
    products that draw most views in the map-side combine.
    """
    e = events.filter(F.col("product_id").isNotNull() & F.col("event_type").isin("product_view", "add_to_cart"))
    per_device = e.groupBy("product_id", "anonymous_id").agg(
        F.count_if(F.col("event_type") == "product_view").alias("_v"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("_c"))
    activity = per_device.groupBy("product_id").agg(
        F.sum("_v").alias("views"), F.count_if(F.col("_v") > 0).alias("viewers"), F.sum("_c").alias("carts"))
    ordered = (facts.filter(F.col("product_id").isNotNull()).groupBy("product_id")
               .agg(F.sum(F.col("quantity").cast("bigint")).alias("units_ordered")))
    out = (products.select("product_id").join(activity, "product_id", "left").join(ordered, "product_id", "left")
           .select("product_id", F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
                   F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                   F.coalesce("carts", F.lit(0)).cast("bigint").alias("carts"),
                   F.coalesce("units_ordered", F.lit(0)).cast("bigint").alias("units_ordered")))
    return out.withColumn("cart_rate", F.when(F.col("views") > 0, F.col("carts") / F.col("views")))


def product_conversion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from brightlake.plans.silver import silver_events

    return product_conversion(read_source(spark, source_dir, "products"), silver_events(spark, source_dir),
                              sales_facts(spark, source_dir))


def purchase_order_match(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Purchase events against orders: presence on each side, value and user differences."""
    buys = events.filter((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    per_order_events = buys.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("purchase_events"), F.sum("value").alias("event_value"),
        F.min("user_id").alias("_uid_lo"), F.max("user_id").alias("_uid_hi"))
    orders = latest.select("order_id", F.col("user_id").alias("_order_uid"), "goods_total", "channel",
                           F.lit(True).alias("_in_orders"))
    m = per_order_events.withColumn("_in_events", F.lit(True)).join(orders, "order_id", "full")
    mismatch = (F.col("_order_uid").isNotNull() & F.col("_uid_lo").isNotNull()
                & ((F.col("_uid_lo") != F.col("_order_uid")) | (F.col("_uid_hi") != F.col("_order_uid"))))
    return m.select(
        "order_id", F.coalesce("_in_events", F.lit(False)).alias("in_events"),
        F.coalesce("_in_orders", F.lit(False)).alias("in_orders"),
        F.coalesce("purchase_events", F.lit(0)).cast("bigint").alias("purchase_events"),
        F.col("event_value").cast("decimal(28,2)"), F.col("goods_total").cast(NET_TYPE),
        (F.col("event_value") - F.col("goods_total")).cast("decimal(29,4)").alias("value_diff"),
        "channel", F.coalesce(mismatch, F.lit(False)).alias("user_mismatch"))


def purchase_order_match_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from brightlake.plans.silver import silver_events

    return purchase_order_match(silver_events(spark, source_dir),
                                order_latest(read_source(spark, source_dir, "shop_orders")))


# Sales facts stated in SQL over the exports: latest order versions not
# cancelled, one row per line, joined to shoppers, countries and products.
SALES_FACTS_SQL = """
WITH latest AS (
  SELECT order_id, user_id, placed_at, upper(trim(ship_country)) AS ship_country, coupon_code, lines
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
      AND lower(trim(status)) IS DISTINCT FROM 'cancelled'
), lines AS (
  SELECT order_id, user_id, placed_at, ship_country, unnest(lines) AS l FROM latest
)
SELECT x.order_id, x.l.line_no AS line_no, CAST(x.placed_at AS DATE) AS order_date, x.user_id, s.segment,
       x.ship_country, c.region, x.l.product_id AS product_id, p.title,
       lower(array_to_string(list_transform(string_split(p.category, '>'), lambda t: trim(t, ' ')), ' > '))
         AS category,
       x.l.quantity AS quantity, x.l.unit_price AS unit_price, x.l.discount_pct AS discount_pct,
       CAST(x.l.quantity * x.l.unit_price * (1 - x.l.discount_pct) AS DECIMAL(20, 4)) AS net
FROM lines x
LEFT JOIN shoppers s ON s.user_id = x.user_id
LEFT JOIN countries c ON c.country_code = x.ship_country
LEFT JOIN products p ON p.product_id = x.l.product_id
"""

# Orders, shoppers and net sales per normalised coupon code.
COUPON_USAGE_SQL = """
WITH o AS (
  SELECT order_id, user_id, upper(trim(coupon_code)) AS code FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
      AND lower(trim(status)) IS DISTINCT FROM 'cancelled'
), facts AS (""" + SALES_FACTS_SQL + """)
SELECT o.code, COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.user_id) AS users,
       CAST(SUM(f.net) AS DECIMAL(28, 4)) AS net_sales
FROM o LEFT JOIN facts f ON f.order_id = o.order_id
WHERE o.code IS NOT NULL AND o.code <> ''
GROUP BY o.code
"""

# The ten best products by net revenue overall and per category.
TOP_PRODUCTS_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """),
per_product AS (
  SELECT product_id, category, SUM(net) AS net_revenue, SUM(quantity) AS units,
         COUNT(DISTINCT order_id) AS orders
  FROM facts WHERE product_id IS NOT NULL GROUP BY product_id, category
), scoped AS (
  SELECT 'all' AS scope, * FROM per_product
  UNION ALL
  SELECT category AS scope, * FROM per_product WHERE category IS NOT NULL
)
SELECT scope, CAST(rank AS INTEGER) AS rank, product_id, CAST(net_revenue AS DECIMAL(28, 4)) AS net_revenue,
       CAST(units AS BIGINT) AS units, CAST(orders AS BIGINT) AS orders
FROM (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY net_revenue DESC NULLS LAST, product_id) AS rank
      FROM scoped)
WHERE rank <= 10
"""

# Region > country > date rollup of net revenue, units and orders.
SALES_ROLLUP_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """)
SELECT region, ship_country, order_date,
       CAST(GROUPING(region) + GROUPING(ship_country) + GROUPING(order_date) AS INTEGER) AS level,
       CAST(SUM(net) AS DECIMAL(28, 4)) AS net_revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(net) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_value
FROM facts
GROUP BY ROLLUP (region, ship_country, order_date)
"""

# Per-shopper order count, spend and order dates as of the end of the span.
CUSTOMER_KPIS_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """),
per_user AS (
  SELECT user_id, COUNT(DISTINCT order_id) AS orders, SUM(net) AS net_spend,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM facts WHERE user_id IS NOT NULL AND order_date <= DATE '2026-03-31' GROUP BY user_id
)
SELECT s.user_id, CAST(COALESCE(u.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(u.net_spend, 0) AS DECIMAL(28, 4)) AS net_spend, u.first_order_date, u.last_order_date,
       CAST(DATE '2026-03-31' - u.last_order_date AS INTEGER) AS days_since_last
FROM shoppers s LEFT JOIN per_user u ON u.user_id = s.user_id
"""

# Recency, frequency and monetary scores 1 to 5 from ranks with ties sharing the lowest rank.
RFM_SCORES_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """),
u AS (SELECT user_id, CAST(DATE '2026-03-31' - MAX(order_date) AS INTEGER) AS recency_days,
             COUNT(DISTINCT order_id) AS frequency, CAST(SUM(net) AS DECIMAL(28, 4)) AS monetary
      FROM facts WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
             rank() OVER (ORDER BY monetary) AS mr, COUNT(*) OVER () AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER)::VARCHAR || CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER)::VARCHAR AS rfm
FROM r
"""

# Net sales per region and date with the running total and the trailing seven-day average.
REVENUE_RUNNING_TOTALS_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """),
d AS (SELECT region, order_date, SUM(net) AS net_sales FROM facts GROUP BY 1, 2)
SELECT region, order_date, CAST(net_sales AS DECIMAL(28, 4)) AS net_sales,
       CAST(SUM(net_sales) OVER (PARTITION BY region ORDER BY order_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28, 4)) AS running_total,
       CAST(SUM(net_sales) OVER (PARTITION BY region ORDER BY order_date
                                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM d
"""

# Pairs of products in at least three common orders, with co-order counts and lift.
BASKET_AFFINITY_SQL = """
WITH facts AS (""" + SALES_FACTS_SQL + """),
i AS (SELECT DISTINCT order_id, product_id FROM facts WHERE product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM facts),
p AS (SELECT product_id, COUNT(*) AS orders FROM i GROUP BY 1),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 3)
SELECT t.product_a, t.product_b, t.together, pa.orders AS orders_a, pb.orders AS orders_b,
       t.together * n.n / (pa.orders * pb.orders) AS lift
FROM t JOIN p pa ON pa.product_id = t.product_a JOIN p pb ON pb.product_id = t.product_b, n
"""

# Views, viewers, cart adds and units ordered per catalog product.
PRODUCT_CONVERSION_SQL = """
WITH e AS (""" + SILVER_EVENTS_SQL + """),
facts AS (""" + SALES_FACTS_SQL + """),
a AS (SELECT product_id, COUNT(*) FILTER (WHERE event_type = 'product_view') AS views,
             COUNT(DISTINCT anonymous_id) FILTER (WHERE event_type = 'product_view') AS viewers,
             COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS carts
      FROM e WHERE product_id IS NOT NULL GROUP BY 1),
o AS (SELECT product_id, SUM(quantity) AS units FROM facts WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, COALESCE(a.views, 0) AS views, COALESCE(a.viewers, 0) AS viewers,
       COALESCE(a.carts, 0) AS carts, CAST(COALESCE(o.units, 0) AS BIGINT) AS units_ordered,
       CASE WHEN COALESCE(a.views, 0) > 0 THEN a.carts / a.views END AS cart_rate
FROM products p LEFT JOIN a ON a.product_id = p.product_id LEFT JOIN o ON o.product_id = p.product_id
"""

# Purchase events against orders: presence, amounts and user differences per order id.
PURCHASE_ORDER_MATCH_SQL = """
WITH e AS (SELECT * FROM (""" + SILVER_EVENTS_SQL + """) WHERE event_type = 'purchase' AND order_id IS NOT NULL),
pe AS (SELECT order_id, COUNT(*) AS n, SUM(value) AS v, list(user_id) FILTER (WHERE user_id IS NOT NULL) AS uids
       FROM e GROUP BY 1),
o AS (""" + ORDER_LATEST_SQL + """)
SELECT COALESCE(pe.order_id, o.order_id) AS order_id, pe.order_id IS NOT NULL AS in_events,
       o.order_id IS NOT NULL AS in_orders, CAST(COALESCE(pe.n, 0) AS BIGINT) AS purchase_events,
       CAST(pe.v AS DECIMAL(28, 2)) AS event_value, o.goods_total,
       CAST(pe.v - o.goods_total AS DECIMAL(29, 4)) AS value_diff, o.channel,
       COALESCE(o.user_id IS NOT NULL AND len(list_filter(pe.uids, lambda u: u <> o.user_id)) > 0, false)
         AS user_mismatch
FROM pe FULL OUTER JOIN o ON o.order_id = pe.order_id
"""
