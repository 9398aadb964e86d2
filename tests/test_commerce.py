"""The daily run of orders and refunds equals net revenue computed from everything that arrived."""

import pytest
from pyspark.sql import functions as F

from brightlake.lake import read_table
from brightlake.plans import commerce
from brightlake.plans.lakehouse import fresh_lake
from brightlake.plans.orders import OrderTable, order_latest
from brightlake.plans.refunds import clean_refunds, net_revenue_daily, parse_refund_lines
from brightlake.plans.sales import build_sales_facts
from brightlake.session import read_source


def rows(df):
    return sorted(map(tuple, df.select(*commerce.REVENUE_COLUMNS).collect()))


def test_each_day_equals_net_revenue_of_all_arrivals(spark, sf01, monkeypatch):
    """Three runs, each broken off before another step and started again."""
    read = lambda name: read_source(spark, sf01, name)
    orders, lines, lake = read("shop_orders"), read("landed_files"), fresh_lake(spark)
    arrived = lambda day: (orders.filter(F.to_date("updated_at") <= F.lit(day)), lines.filter(F.split("file_name", "/")[2] <= F.lit(day)))

    def expected(day):
        orders, lines = arrived(day)
        facts = build_sales_facts(order_latest(orders), read("shoppers"), read("products"), read("countries"))
        return rows(net_revenue_daily(facts, clean_refunds(parse_refund_lines(lines), orders)))

    commerce.take_in(lake, *arrived("2026-03-17"))
    assert rows(read_table(lake, "gold", "net_revenue")) == expected("2026-03-17")
    for day, step in (("2026-03-18", "add_refunds"), ("2026-03-19", "refresh_revenue")):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(commerce, step, lambda *args: 1 / 0)
            commerce.run_day(lake, orders, lines, day)
        assert rows(commerce.run_day(lake, orders, lines, day)) == expected(day)
    malformed = parse_refund_lines(arrived("2026-03-19")[1])
    assert read_table(lake, "bronze", "refund_lines").count() == malformed.count()
    assert read_table(lake, "silver", "refunds").count() == malformed.filter("corrupt_record IS NULL").select("refund_id").distinct().count()


def test_a_merge_rewrites_only_the_part_of_its_order(spark, sf01):
    orders, lake = read_source(spark, sf01, "shop_orders"), fresh_lake(spark)
    table = OrderTable(lake)
    table.initial_load(orders)
    files = lambda: {r[0] for r in read_table(lake, "silver", "orders").select("_metadata.file_path").distinct().collect()}
    before, content = files(), sorted(map(str, table.read().collect()))
    one = orders.limit(1).withColumn("version", F.lit(99)).withColumn("status", F.lit("CANCELLED")).checkpoint()
    assert len(table.merge(one)) == 1
    assert len(before - files()) == len(files() - before) == 1
    changed = set(map(str, table.read().collect())) ^ set(content)
    assert len(changed) == 2 and table.read().filter("version = 99 AND status = 'cancelled'").count() == 1
