"""An environment's layers lie in storage of their own, and setting it up again changes nothing."""

import os

import pytest

from brightlake.lake import Lake, read_table
from brightlake.plans.environments import CLICK_TABLES, lake_setup_job, verify_storage
from brightlake.plans.lakehouse import load_lake
from brightlake.session import work_dir
from brightlake.sources.topic import read_messages


def test_two_environments_and_a_repeated_setup(spark, data_root):
    messages = read_messages(spark, os.path.join(data_root, "odd"))
    root = work_dir(spark, "test-environments")
    roots = {layer: f"{root}/{layer}" for layer in ("bronze", "silver", "gold")}
    tag = root.rsplit("-", 1)[1]
    dev, prod = (Lake(spark, root, env, f"{env}_{tag}", roots) for env in ("dev", "prod"))
    load_lake(dev, messages)
    before = sorted(verify_storage(dev, CLICK_TABLES).collect())
    where = dev.storage_locations()
    assert [(r.layer, r.table_name, r.location_name) for r in before] == [(a, b, f"{a}_location") for a, b in sorted(CLICK_TABLES)]
    assert all(r.rows == r.stored_rows > 0 for r in before)
    assert before[0].rows == messages.count()
    assert [path.endswith(f"/{name.split('_')[0]}/dev/{name.split('_')[0]}") for name, path in where.items()] == [True] * 3
    dev.setup()
    load_lake(prod, messages.limit(5))
    assert dev.storage_locations() == where
    assert sorted(verify_storage(dev, CLICK_TABLES).collect()) == before
    assert read_table(prod, "bronze", "click_events").count() == 5
    for layer in roots:
        files = {f.split(f"/{tag}/")[-1] for name in spark.catalog.listTables(dev.schema(layer)) for f in spark.table(f"{dev.schema(layer)}.{name.name}").inputFiles()}
        assert files and all(f"/{layer}/dev/{layer}/" in f for f in files)


def test_nested_roots_are_refused(spark):
    lake = Lake(spark, "/a", roots={"silver": "/a/dev/bronze"})
    with pytest.raises(ValueError, match="inside"):
        lake.setup()


def test_job(spark, data_root):
    assert all(r.rows == r.stored_rows for r in lake_setup_job(spark, os.path.join(data_root, "sf0.001")).collect())
