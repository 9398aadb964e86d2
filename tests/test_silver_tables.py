"""The silver tables from made-up topic messages: what is parsed, what is kept, what a rerun changes."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brightlake.lake import Lake, read_table, write_table
from brightlake.operators.parse import PARSED_COLUMNS, parse_clicks
from brightlake.plans.audits import reconcile
from brightlake.plans.lakehouse import fresh_lake
from brightlake.plans.silver import write_silver
from brightlake.session import work_dir

BRONZE = "topic_partition INT, topic_offset BIGINT, enqueued_at TIMESTAMP, raw BINARY"
NOON = dt.datetime(2026, 3, 1, 12)


def message(event_id, **fields):
    body = {"event_id": event_id, "event_type": "login", "ts": "2026-03-01T11:00:00Z", "anonymous_id": "d"}
    return json.dumps(body | fields).encode()


def bronze_of(spark, bodies):
    return spark.createDataFrame([(0, i, NOON + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)], BRONZE)


@pytest.mark.parametrize("body, ok", [
    (b'{"event_id": 1}', True), (b' {"event_id": 1}\n', True), (b"{}", True), (None, False), (b"", False), (b"[1]", False),
    (b'{"event_id": 1} xyz', False), (b'{"event_id": 1}{"event_id": 2}', False), (b'{"event_id": 1},{"a": 2}', False),
    (b'{"event_id": 1}] {', False), (b'{"event_id": 1}, 0]', False), (b'{"event_id": 1', False), (b'{"a": "\xff"}', False),
])
def test_a_body_is_exactly_one_json_object(spark, body, ok):
    row = parse_clicks(bronze_of(spark, [body])).first()
    assert row.body_ok is ok and row.event_id == (1 if ok and b"event_id" in body else None)


def test_fields_of_the_right_kind(spark):
    bodies = [
        message(1, event_type=" LOGIN ", user_id="12", value="3.5", utm={"source": "mail"}, device={"type": "tv"}),
        message("1", event_type=" ", user_id="x1", value=True, anonymous_id=5, quantity=1.5, ts="2026-03-01"),
        message(2, ts=1772362800000, user_id=7, value=-1, quantity=2), message(3, ts="2026-03-01T01:30:00+02:00"),
    ]
    a, b, c, d = parse_clicks(bronze_of(spark, bodies)).orderBy("topic_offset").collect()
    assert (a.event_type, a.user_id, float(a.value), a.utm_source, a.device_type) == ("login", 12, 3.5, "mail", "tv")
    assert b.body_ok and {b[x] for x in PARSED_COLUMNS[4:]} == {None}
    assert (c.user_id, float(c.value), c.quantity, c.event_date) == (7, -1.0, 2, dt.date(2026, 3, 1))
    assert d.event_date == dt.date(2026, 2, 28)


def test_every_message_is_stored_once_and_a_rerun_changes_nothing(spark):
    lake = fresh_lake(spark)
    bodies = [message(1), message(1, ts="2026-03-02T11:00:00Z"), message(2), b"{", b"{", message(3, value=-1), message(2)]
    bronze = bronze_of(spark, bodies)
    for _ in range(2):
        write_silver(lake, bronze)
        events, bad = (read_table(lake, "silver", t) for t in ("click_events", "click_quarantine"))
        assert sorted(r.topic_offset for r in events.collect()) == [0, 2]
        assert sorted((r.topic_offset, r.reasons[-1]) for r in bad.collect()) == [
            (3, "well_formed"), (4, "well_formed"), (5, "non_negative_value")]
    assert tuple(reconcile(bronze, events, bad).first()) == (7, 5, 2, 0, 2)
    lost = events.filter("event_id = 1")
    assert tuple(reconcile(bronze, lost, bad).first()) == (7, 4, 3, 0, 1)


def test_stored_positions_are_counted_once(spark):
    """Made-up tables with repeated, unknown and null positions: a null position matches nothing."""
    row = lambda n: (0, n, NOON, message(7))
    bronze = spark.createDataFrame([row(1), row(1), row(1), row(2), row(3), row(None)], BRONZE)
    silver = spark.createDataFrame([(7, 0, 1), (7, 0, 3), (7, 0, 3), (8, 0, None)], "event_id BIGINT, topic_partition INT, topic_offset BIGINT")
    bad = silver.select("topic_partition", F.lit(9).cast("bigint").alias("topic_offset")).limit(1)
    got = reconcile(bronze, silver, bad)
    assert tuple(got.first()) == (6, 2, 4, 3, 3)
    # the comparison of all positions isn't part of the last step
    assert "FullOuter" not in got._jdf.queryExecution().optimizedPlan().toString()
    nothing = bronze.limit(0)
    assert tuple(reconcile(nothing, silver.limit(0), bad.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_no_messages_give_empty_tables(spark):
    lake = fresh_lake(spark)
    write_silver(lake, bronze_of(spark, []))
    assert read_table(lake, "silver", "click_events").count() == read_table(lake, "silver", "click_quarantine").count() == 0


def test_layers_in_folders_of_their_own(spark):
    root = work_dir(spark, "roots")
    lake = Lake(spark, f"{root}/a", namespace=f"n{abs(hash(root))}", roots={"silver": f"{root}/b", "gold": f"{root}/c"})
    for n, layer in enumerate(["bronze", "silver", "gold"]):
        path = write_table(lake, spark.range(n + 1), layer, "t")
        assert path == f"{root}/{'abc'[n]}/dev/{layer}/t"
        assert read_table(lake, layer, "t").count() == spark.read.parquet(path).agg(F.count("id")).first()[0] == n + 1


def test_each_field_is_taken_out_of_a_body_once(spark, capsys):
    parse_clicks(bronze_of(spark, [b"{}"])).explain()
    plan = capsys.readouterr().out
    fields = ["event_id", "event_type", "ts", "user_id", "value", "anonymous_id", "product_id", "device.type"]
    assert [plan.count(f"$.{field},") for field in fields] == [1] * len(fields)
