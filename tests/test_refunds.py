"""Refund report lines: typing, malformed lines kept, resent copies folded, provider and order checks."""

from decimal import Decimal

from brightlake.plans.refunds import clean_refunds, parse_refund_lines

HEADER = "refund_id,order_id,amount,reason,refunded_at"
# made-up report lines covering each kind of dirt the landing folder receives
LINES = [
    ("landing/refunds/d1/psp-a-000.csv", 1, "﻿" + HEADER + "\r"),
    ("landing/refunds/d1/psp-a-000.csv", 2, 'r1,11,10.50,"damaged, ""really"" replaced",2026-03-07T00:50:03Z\r'),
    ("landing/refunds/d1/psp-a-000.csv", 3, "r2,12,9.99 EUR,late,2026-03-07T01:00:00Z"),
    ("landing/refunds/d1/psp-a-000.csv", 4, "r3,13,5.00,late"),
    ("landing/refunds/d1/psp-a-000.csv", 5, "   "),
    ("landing/refunds/d1/psp-a-000.csv", 6, "r4,14,5.00,late,2026-03-07T01:00:00Z,extra"),
    ("landing/refunds/d1/psp-a-000.csv", 7, "r5,x15,5.00,late,2026-03-07T01:00:00Z"),
    ("landing/refunds/d1/psp-a-000.csv", 8, "r6,16,5.00,,2026-03-07"),
    ("landing/refunds/d1/psp-a-000-resent.csv", 1, HEADER),
    ("landing/refunds/d1/psp-a-000-resent.csv", 2, 'r1,11,10.50,"damaged, ""really"" replaced",2026-03-07T00:50:03Z'),
    ("landing/refunds/d1/psp-b-000.jsonl", 1,
     '{"refund_id": "r7", "order_id": 17, "amount": "48.51", "reason": "x", "refunded_at": "2026-03-20T23:16:53.276802Z"}'),
    ("landing/refunds/d1/psp-b-000.jsonl", 2,
     '{"refund_id": "r8", "order_id": 18, "amount": 100.28999999999999, "reason": "y", '
     '"refunded_at": "2026-03-28T21:24:51.225958Z"}'),
    ("landing/refunds/d1/psp-b-000.jsonl", 3, '{"refund_id": "r9", "order_id": 19, "amount": "75'),
    ("landing/refunds/d1/psp-b-000.jsonl", 4,
     '{"refund_id": "r10", "order_id": "20", "amount": 1, "reason": "z", "refunded_at": "2026-03-28T21:24:51Z"}'),
    ("landing/refunds/d1/psp-b-000.jsonl", 5,
     '{"refund_id": "r11", "order_id": 21, "amount": "1.5 EUR", "reason": "z", "refunded_at": "2026-03-28T21:24:51Z"}'),
    ("landing/refunds/d1/psp-b-000.jsonl", 6, ""),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")


def test_each_line_typed_or_kept_whole(spark):
    rows = {(r.source_file.rsplit("/", 1)[1], r.line_no): r for r in parse_refund_lines(_lines(spark)).collect()}
    # headers and blank lines are not data
    assert ("psp-a-000.csv", 1) not in rows and ("psp-a-000.csv", 5) not in rows
    assert ("psp-b-000.jsonl", 6) not in rows
    good = rows[("psp-a-000.csv", 2)]
    assert good.corrupt_record is None
    assert (good.refund_id, good.order_id, good.amount, good.reason) == (
        "r1", 11, Decimal("10.50"), 'damaged, "really" replaced')
    assert good.refunded_at.isoformat() == "2026-03-07T00:50:03"
    for bad in [("psp-a-000.csv", 3), ("psp-a-000.csv", 4), ("psp-a-000.csv", 6), ("psp-a-000.csv", 7),
                ("psp-a-000.csv", 8), ("psp-b-000.jsonl", 3), ("psp-b-000.jsonl", 4), ("psp-b-000.jsonl", 5)]:
        r = rows[bad]
        assert r.corrupt_record is not None, bad
        assert (r.refund_id, r.order_id, r.amount, r.reason, r.refunded_at) == (None,) * 5, bad
    assert rows[("psp-a-000.csv", 3)].corrupt_record == "r2,12,9.99 EUR,late,2026-03-07T01:00:00Z"
    assert rows[("psp-b-000.jsonl", 1)].amount == Decimal("48.51")
    assert rows[("psp-b-000.jsonl", 2)].amount == Decimal("100.29")
    assert len(rows) == 12


def test_clean_folds_resent_copies_and_checks_orders(spark):
    orders = spark.createDataFrame([(11,), (11,), (18,)], "order_id BIGINT")
    out = {r.refund_id: r for r in clean_refunds(parse_refund_lines(_lines(spark)), orders).collect()}
    assert sorted(out) == ["r1", "r7", "r8"]
    assert out["r1"].provider == "psp-a" and out["r7"].provider == "psp-b"
    assert out["r1"].order_known and out["r8"].order_known and not out["r7"].order_known
