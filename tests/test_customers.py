"""Customer rows and refund findings, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from brightlake.plans.customers import customer_360
from brightlake.plans.refunds import match_refunds

T = [dt.datetime(2026, 3, day) for day in range(1, 10)]


def test_customer_rows(spark):
    accounts = spark.createDataFrame([(1, " Ann@X.org", "Ann", "de", "gold"), (2, None, None, "XX", None)],
                                     "user_id long, email string, full_name string, country_code string, segment string")
    countries = spark.createDataFrame([("DE",)], "country_code string")
    events = spark.createDataFrame(
        [(1, "a", T[3], 5, "mail"), (1, "b", T[1], 4, None), (1, "b", T[2], 9, "ads"), (1, "b", T[2], 8, "web"), (None, "a", T[7], 1, "mail"),
         (3, "c", T[1], 2, "mail")], "user_id long, anonymous_id string, ts timestamp, event_id long, utm_source string")
    facts = spark.createDataFrame([(10, 1, D("5.0000"), 1), (10, 1, D("2.5000"), 1), (11, 1, D("1.0000"), 1), (12, None, D("9.0000"), 1)],
                                  "order_id long, user_id long, net decimal(20,4), quantity int")
    refunds = spark.createDataFrame([("r1", 10, D("1.25")), ("r2", 10, D("1.00")), ("r3", 99, D("7.00")), ("r4", 12, D("9.00"))],
                                    "refund_id string, order_id long, amount decimal(12,2)")
    rows = sorted(tuple(r) for r in customer_360(accounts, countries, events, facts, refunds).collect())
    assert rows == [(1, "ann@x.org", "DE", "gold", 2, T[3], "web", 2, D("8.5000"), D("2.25"), D("6.2500")),
                    (2, None, None, None, 0, None, None, 0, D(0), D(0), D(0))]


def test_refund_findings(spark):
    line = [(1, 7, 1, D("10.00"), D("0.00"))]
    versions = [(1, ["placed", "paid", "Returned "]), (2, ["placed", "PAID", "cancelled"]), (3, ["placed", "cancelled"]), (4, ["placed", "paid"]),
                (5, ["returned"]), (6, ["returned"]), (7, ["placed", "cancelled"])]
    orders = spark.createDataFrame([(o, v, None, s, T[0], T[v], "web", "DE", None, None, line) for o, steps in versions for v, s in enumerate(steps, 1)] * 2,
                                   "order_id long, version int, user_id long, status string, placed_at timestamp, updated_at timestamp, channel string, "
                                   "ship_country string, shipping_fee decimal(12,2), coupon_code string, lines array<struct<line_no:int,product_id:long,"
                                   "quantity:int,unit_price:decimal(12,2),discount_pct:decimal(4,2)>>")
    paid = [(1, "10.05"), (3, "1.00"), (4, "1.00"), (5, "10.00"), (5, "0.06"), (6, "3.00"), (8, "1.00")]
    refunds = spark.createDataFrame([(str(i), o, D(a)) for i, (o, a) in enumerate(paid)], "refund_id string, order_id long, amount decimal(12,2)")
    rows = {r.order_id: (r.status, r.refunds, r.refunded, r.finding) for r in match_refunds(orders, refunds).collect()}
    assert rows == {1: ("returned", 1, D("10.05"), "settled"), 2: ("cancelled", 0, D(0), "missing"), 3: ("cancelled", 1, D(1), "not_due"),
                    4: ("paid", 1, D(1), "not_due"), 5: ("returned", 2, D("10.06"), "excess"), 6: ("returned", 1, D(3), "settled"),
                    8: (None, 1, D(1), "unknown_order")}
