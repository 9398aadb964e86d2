"""Measures on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from brightlake.plans import audits, refunds, traffic, users

DAY = dt.date(2026, 3, 1)
NEXT = dt.date(2026, 3, 2)


def at(seconds: float, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 10) + dt.timedelta(seconds=seconds)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funnel_steps_follow_each_other_on_one_day(spark):
    steps = traffic.FUNNEL_STEPS
    events = [("all", DAY, steps[i], at(400 * i)) for i in range(4)]
    events += [("together", DAY, s, at(0)) for s in steps]  # one instant is one step
    events += [("backwards", DAY, steps[3 - i], at(i)) for i in range(4)]
    events += [("overnight", DAY, steps[0], at(0)), ("overnight", NEXT, steps[1], at(0, NEXT))]
    events += [("again", DAY, s, at(i)) for i, s in enumerate(["add_to_cart", "product_view", "product_view", "add_to_cart", "purchase"])]
    df = spark.createDataFrame(events, "anonymous_id STRING, event_date DATE, event_type STRING, ts TIMESTAMP")
    assert _rows(traffic.funnel_daily(df)) == [(DAY, 5, 2, 1, 1)]


def test_first_purchase_counts_the_events_before_it(spark):
    events = [(1, at(-7200), "login"), (1, at(-10), "search"), (1, at(0), "purchase"), (1, at(0), "page_view"), (1, at(5), "purchase"),
              (1, at(9000), "purchase"), (2, at(0), "login"), (None, at(0), "purchase"), (3, at(0), "purchase")]
    df = spark.createDataFrame(events, "user_id BIGINT, ts TIMESTAMP, event_type STRING")
    assert _rows(users.time_to_first_purchase(df)) == [(1, at(-7200), at(0), 2.0, 2), (3, at(0), at(0), 0.0, 0)]


def test_search_terms_ignore_case_width_and_spaces(spark):
    searches = [("Red Shoes", "a"), ("  red   shoes ", "a"), ("ＲＥＤ shoes", "b"), ("hat", "a"), ("bag", "a"), ("  ", "a"), (None, "a")]
    df = spark.createDataFrame([("search", *s) for s in searches] + [("login", "hat", "c")],
                               "event_type STRING, search_query STRING, anonymous_id STRING")
    assert _rows(traffic.search_terms_top(df)) == [(1, "red shoes", 3, 2), (2, "bag", 1, 1), (3, "hat", 1, 1)]


def test_refunds_by_order_date_refund_date_and_reason(spark):
    latest = spark.createDataFrame(
        [(1, "delivered", at(0), D("10")), (2, "returned", at(1), D("20")), (3, "cancelled", at(2), D("40")), (4, "paid", at(0, NEXT), D("5"))],
        "order_id BIGINT, status STRING, placed_at TIMESTAMP, goods_total DECIMAL(28,4)")
    given = spark.createDataFrame(
        [(2, D("3"), "Too  big ", at(0, NEXT), True), (2, D("4"), "too big", at(5, NEXT), True), (3, D("40"), None, at(0, NEXT), True),
         (99, D("1"), "late", at(0), False)],
        "order_id BIGINT, amount DECIMAL(18,2), reason STRING, refunded_at TIMESTAMP, order_known BOOLEAN")
    assert _rows(refunds.refund_rate_daily(latest, given)) == [(DAY, 2, 1, D("30"), D("7"), 0.5), (NEXT, 1, 0, D("5"), D("0"), 0.0)]
    facts = spark.createDataFrame([(DAY, D("10")), (DAY, D("20"))], "order_date DATE, net DECIMAL(28,4)")
    assert _rows(refunds.net_revenue_daily(facts, given)) == [
        (DAY, D("30"), D("1"), D("29"), D("29")), (NEXT, D("0"), D("47"), D("-47"), D("-18"))]
    assert _rows(refunds.refund_reasons_daily(given)) == sorted(
        [(DAY, "late", 1, D("1.00"), 0), (NEXT, None, 1, D("40.00"), 1), (NEXT, "too big", 2, D("7.00"), 2)], key=repr)


def test_every_kind_of_orphan_is_counted(spark):
    events = spark.createDataFrame([(1, 5, 7), (8, None, 70), (8, 50, None), (9, 5, 7)], "user_id BIGINT, product_id BIGINT, order_id BIGINT")
    latest = spark.createDataFrame([(7, 1, [(5,), (50,), (51,)]), (6, None, [(5,)])],
                                   "order_id BIGINT, user_id BIGINT, lines ARRAY<STRUCT<product_id: BIGINT>>")
    given = spark.createDataFrame([(7, True), (70, False), (70, False)], "order_id BIGINT, order_known BOOLEAN")
    shoppers, products = spark.createDataFrame([(1,)], "user_id BIGINT"), spark.createDataFrame([(5,)], "product_id BIGINT")
    assert _rows(audits.orphan_references(events, latest, given, shoppers, products)) == [
        ("events", "order_id", 1, 1), ("events", "product_id", 1, 1), ("events", "user_id", 3, 2),
        ("orders", "product_id", 2, 2), ("orders", "user_id", 0, 0), ("refunds", "order_id", 2, 1)]
