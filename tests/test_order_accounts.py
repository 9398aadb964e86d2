"""Accounts as of the time of an order, on made-up versions."""

import datetime as dt

from brightlake.plans.order_accounts import order_accounts

HISTORY = "user_id long, seq long, op string, segment string, country_code string, valid_from timestamp"


def day(n):
    return dt.datetime(2026, 3, n)


def test_the_highest_version_so_far_counts(spark):
    history = spark.createDataFrame([
        (1, 10, "snapshot", "vip", "de", day(2)), (1, 10, "u", "consumer", "fr", day(2)),  # equal numbers: the snapshot's counts
        (1, 30, "u", "business", " us ", day(5)), (1, 20, "u", "consumer", "fr", day(7)),  # 20 is committed after 30
        (1, 40, "d", None, None, day(9)), (2, 5, "c", "consumer", "XX", day(3))], HISTORY)
    placed = {1: (1, day(1)), 2: (1, day(2)), 3: (1, day(5)), 4: (1, day(8)), 5: (1, day(9)), 6: (2, day(4)), 7: (None, day(4)), 8: (9, day(4))}
    orders = spark.createDataFrame([(i, *p, 1, "paid") for i, p in placed.items()] + [(99, 1, day(3), 1, "cancelled")],
                                   "order_id long, user_id long, placed_at timestamp, goods_total int, status string")
    current = spark.createDataFrame([(2, "vip")], "user_id long, segment string")
    countries = spark.createDataFrame([("DE", "Europe"), ("US", "North America")], "country_code string, region string")
    found = order_accounts(orders, history, current, countries).collect()
    assert {r.order_id: (r.account_state, r.segment, r.country_code, r.region, r.segment_now) for r in found} == {
        1: ("none", None, None, None, None), 2: ("live", "vip", "DE", "Europe", None),
        3: ("live", "business", "US", "North America", None), 4: ("live", "business", "US", "North America", None),
        5: ("deleted", None, None, None, None), 6: ("live", "consumer", "XX", None, "vip"),
        7: ("none", None, None, None, None), 8: ("none", None, None, None, None)}
    assert len(found) == len(placed)
