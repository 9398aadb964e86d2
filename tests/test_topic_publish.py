from brightlake.plans.bronze import publish_to_topic
from brightlake.lake import run_lake
from brightlake.session import read_source


def test_a_second_call_continues_each_partition(spark, data_root):
    events = read_source(spark, f"{data_root}/sf0.001", "events")
    lake = run_lake(spark, "publish")
    first = {tuple(r) for r in publish_to_topic(lake, events).select("partition", "offset").collect()}
    second = {tuple(r) for r in publish_to_topic(lake, events).select("partition", "offset").collect()}
    assert len(first) == len(second) == events.count() and not first & second
