"""Approved event types move from quarantine to silver, whatever step a run breaks off at."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brightlake.lake import read_table
from brightlake.operators.parse import PARSED_COLUMNS
from brightlake.plans import reprocess
from brightlake.plans.lakehouse import fresh_lake, gold_table, load_lake
from brightlake.plans.reprocess import reprocess_quarantine
from brightlake.plans.traffic import daily_kpis


def messages(spark):
    """Made-up messages: offset, event id, type, day of the event, further fields."""
    made_up = [
        (1, 10, "page_view", 1, {}), (2, 11, " Hover ", 1, {"value": 2.5, "product_id": 7}), (3, 11, "hover", 1, {}),
        (4, 12, "scroll_depth", 2, {}), (5, 13, "hover", 2, {"value": -1}), (6, 14, "zoom", 2, {}), (7, 15, None, 2, {}),
        (8, 10, "hover", 3, {}), (9, 16, "hover", 4, {}),
    ]
    rows = [(b"d", json.dumps({"event_id": i, "event_type": kind, "ts": f"2026-03-0{day}T10:00:00Z", "anonymous_id": "d", **more}).encode(),
             "clickstream-events", 0, offset, dt.datetime(2026, 3, 5, 0, offset), 0) for offset, i, kind, day, more in made_up]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def state(lake):
    events = {(r.event_id, r.topic_offset): r.event_type for r in read_table(lake, "silver", "click_events").collect()}
    held = sorted(r.topic_offset for r in read_table(lake, "silver", "click_quarantine").collect())
    return events, held


AFTER = ({(10, 1): "page_view", (11, 2): "hover", (12, 4): "scroll_depth", (16, 9): "hover"}, [5, 6, 7])


def check(lake):
    assert state(lake) == AFTER
    expected = daily_kpis(read_table(lake, "silver", "click_events"))
    gold = gold_table(lake)
    assert sorted(gold.collect()) == sorted(expected.select(*gold.columns).collect())


def test_explained_messages_move_once(spark):
    lake = fresh_lake(spark)
    load_lake(lake, messages(spark))
    assert state(lake) == ({(10, 1): "page_view"}, [2, 3, 4, 5, 6, 7, 8, 9])
    added = reprocess_quarantine(lake)
    assert added.columns == PARSED_COLUMNS and {(r.event_id, r.value and float(r.value), r.product_id) for r in added.collect()} == {
        (11, 2.5, 7), (12, None, None), (16, None, None)}
    check(lake)
    assert reprocess_quarantine(lake).count() == 0
    check(lake)


@pytest.mark.parametrize("step, done", [("write_table", True), ("swap_table", False)])
def test_a_run_broken_off_around_any_step_is_completed_by_the_next(spark, monkeypatch, step, done):
    lake = fresh_lake(spark)
    load_lake(lake, messages(spark))
    whole = getattr(reprocess, step)

    def break_off(*args, **options):
        if done:
            whole(*args, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(reprocess, step, break_off)
    with pytest.raises(KeyboardInterrupt):
        reprocess_quarantine(lake)
    monkeypatch.undo()
    reprocess_quarantine(lake)
    check(lake)


def test_rows_of_the_landed_topic(spark, sf01):
    """Added events are those that wider rules would have let through, and no message is lost."""
    lake = fresh_lake(spark)
    from brightlake.sources.topic import read_messages
    load_lake(lake, read_messages(spark, sf01))
    before = read_table(lake, "silver", "click_quarantine").count()
    stored = read_table(lake, "silver", "click_events").count()
    added = reprocess_quarantine(lake)
    moved = before - read_table(lake, "silver", "click_quarantine").count()
    assert 0 < added.count() <= moved
    assert read_table(lake, "silver", "click_events").count() == stored + added.count()
    assert added.filter(~F.col("event_type").isin(*reprocess.NEW_TYPES)).count() == 0
