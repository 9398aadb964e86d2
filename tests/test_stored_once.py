"""Jobs that use silver events several times parse the topic once, into stored rows; plans stay small."""

import datetime as dt
import os

import pytest

from brightlake.operators.sessions import sessionize
from brightlake.plans import audits, models, users, visits

JOBS = [
    models.purchase_propensity_job,
    visits.navigation_transitions_job,
    models.customer_segments_job,
    users.last_touch_attribution_job,
    audits.orphan_references_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_the_result_is_not_computed_from_the_topic_again(spark, data_root, job):
    files = job(spark, os.path.join(data_root, "sf0.01")).inputFiles()
    assert files and not [f for f in files if "click_messages" in f]


def test_sessions_over_hours_and_days_without_events(spark):
    """Made-up minutes of one device: gaps of exactly 30 minutes keep a visit open, also across hours."""
    minutes = [0, 30, 59, 61, 91, 121, 151.5, 170, 200, 230, 5000, 5001]
    first = dt.datetime(2026, 3, 1)
    rows = [("d", i, first + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    got = sessionize(spark.createDataFrame(rows, "anonymous_id string, event_id long, ts timestamp")).orderBy("event_id").collect()
    assert [r.session_number for r in got] == [1] * 6 + [2] * 4 + [3] * 2
    starts = [0] * 6 + [151.5] * 4 + [5000] * 2
    assert [r.session_start for r in got] == [first + dt.timedelta(minutes=m) for m in starts]
