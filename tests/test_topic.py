"""The topic on made-up messages: what is published, replayed and read after a restart."""

import datetime as dt
import hashlib
import json

import pytest

from brightlake.lake import read_table, run_lake, write_table
from brightlake.plans import bronze
from brightlake.sources import topic

NOON = dt.datetime(2026, 3, 30, 12)
OFFSETS = "consumer_group STRING, topic STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP"


def _messages(spark, places):
    """One message for each (partition, offset, minutes after noon)."""
    rows = [(b"d-1", b"{}", topic.TOPIC, p, o, NOON + dt.timedelta(minutes=m)) for p, o, m in places]
    return spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")


def _places(df):
    return sorted((r.topic_partition, r.topic_offset) for r in df.collect())


def test_an_interrupted_resume_lands_every_message_once(spark, monkeypatch):
    lake = run_lake(spark, "resume")
    commits = [("bronze-ingest", topic.TOPIC, 0, 12, NOON), ("bronze-ingest", topic.TOPIC, 0, 11, NOON + dt.timedelta(hours=1)),
               ("audit-replay", topic.TOPIC, 0, 99, NOON + dt.timedelta(hours=2))]
    write_table(lake, spark.createDataFrame(commits, OFFSETS), "bronze", "consumer_offsets")
    places = [(0, 10, 0), (0, 11, 1), (0, 15, 2), (1, 3, 0), (1, 4, 1)]

    def lost(*_):
        raise ConnectionError("made up: the run dies before it commits")

    with monkeypatch.context() as patched:
        patched.setattr(bronze, "new_commits", lost)
        with pytest.raises(ConnectionError):
            bronze.resume_ingest(lake, _messages(spark, places))
    places.append((0, 20, 24 * 60))
    unread = [(0, 11), (0, 15), (0, 20), (1, 3), (1, 4)]
    assert _places(bronze.resume_ingest(lake, _messages(spark, places))) == unread
    assert _places(read_table(lake, "bronze", "click_messages")) == unread
    assert _places(bronze.resume_ingest(lake, _messages(spark, places))) == []
    latest = topic.latest_commits(read_table(lake, "bronze", "consumer_offsets"), group="bronze-ingest")
    assert {r.partition: r.committed_offset for r in latest.collect()} == {0: 21, 1: 5}


def test_replay_keeps_the_last_day_and_honours_start_offsets(spark):
    messages = _messages(spark, [(0, 1, 0), (0, 2, 1), (0, 3, 1440), (0, 4, 1441), (1, 7, 5), (1, 8, 6)])
    as_of = "2026-03-31 12:00:00"
    assert _places(topic.replay(messages, as_of)) == [(0, 2), (0, 3), (1, 7), (1, 8)]
    starts = spark.createDataFrame([(1, 8)], "partition INT, start_offset BIGINT")
    assert _places(topic.replay(messages, as_of, from_offsets=starts)) == [(0, 2), (0, 3), (1, 8)]


def test_published_messages_carry_the_event_in_order_of_time(spark):
    rows = [(3, NOON + dt.timedelta(hours=2), 7, "view", 1.5, None), (1, NOON, 7, "buy", 2.0, "x"), (2, NOON, None, "view", None, None)]
    events = spark.createDataFrame(rows, "event_id BIGINT, ts TIMESTAMP, user_id BIGINT, event_type STRING, value DOUBLE, props STRING")
    out = {json.loads(bytes(r.value))["event_id"]: r for r in topic.publish(events, None).collect()}
    partition = int(hashlib.md5(b"7").hexdigest()[:8], 16) % topic.PARTITIONS
    assert (out[1].partition, out[3].partition, out[2].partition) == (partition, partition, 0)
    assert out[3].offset == out[1].offset + 1 and min(r.offset for r in out.values()) == 0
    assert bytes(out[1].key) == b"7" and out[2].key is None
    assert json.loads(bytes(out[1].value)) == {
        "event_id": 1, "ts": "2026-03-30T12:00:00.000000Z", "user_id": 7, "event_type": "buy", "value": 2.0, "props": "x"}
