"""Merging small files keeps every row exactly once, also when a run breaks off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brightlake.lake import read_table, write_table
from brightlake.plans import compaction
from brightlake.plans.compaction import LEAST_FILE, ONE_FILE, compact_partitions, files_needed
from brightlake.plans.lakehouse import fresh_lake

TABLE = ("bronze", "messages")


@pytest.fixture
def lake(spark):
    """Three days in five appends of two files each; the last day in one append and one file.  Rows are made up, some twice."""
    lake = fresh_lake(spark)
    for n in range(5):
        rows = [(i % 40, bytes([i, n]), dt.date(2026, 3, 1 + i % 3)) for i in range(60)]
        write_table(lake, spark.createDataFrame(rows, "id long, raw binary, day date").repartition(2), *TABLE, mode="append", partition_by=["day"])
    write_table(lake, spark.createDataFrame([(1, b"", dt.date(2026, 3, 4))], "id long, raw binary, day date").coalesce(1), *TABLE, mode="append", partition_by=["day"])
    return lake


def content(lake):
    return sorted((r.day, r.id, bytes(r.raw)) for r in read_table(lake, *TABLE).collect())


def report(lake):
    return {r.day.day: (r.rows, r.files_before, r.files_after) for r in compact_partitions(lake, *TABLE, "day").collect()}


def test_each_day_ends_in_one_file_and_a_second_run_rewrites_nothing(lake):
    rows = content(lake)
    assert report(lake) == {1: (100, 10, 1), 2: (100, 10, 1), 3: (100, 10, 1), 4: (1, 1, 1)}
    files = lambda: sorted(read_table(lake, *TABLE).select("_metadata.file_path").distinct().toPandas()["file_path"])
    merged = files()
    assert content(lake) == rows
    assert report(lake) == {1: (100, 1, 1), 2: (100, 1, 1), 3: (100, 1, 1), 4: (1, 1, 1)} and files() == merged


def test_a_broken_off_run_loses_and_repeats_nothing(lake, monkeypatch):
    rows = content(lake)
    point = compaction.point_partition_at

    def break_off(lake, layer, name, partition, value, folder):
        if value.day == 2:
            raise KeyboardInterrupt
        point(lake, layer, name, partition, value, folder)

    monkeypatch.setattr(compaction, "point_partition_at", break_off)
    with pytest.raises(KeyboardInterrupt):
        report(lake)
    assert content(lake) == rows
    monkeypatch.undo()
    assert {day: r[2] for day, r in report(lake).items()} == {1: 1, 2: 1, 3: 1, 4: 1} and content(lake) == rows


def test_later_rows_reach_merged_partitions(spark, lake):
    report(lake)
    rows = content(lake)
    late = spark.createDataFrame([(7, b"late", dt.date(2026, 3, 1)), (8, b"new", dt.date(2026, 3, 9))], "id long, raw binary, day date")
    write_table(lake, late, *TABLE, mode="append", partition_by=["day"])
    assert content(lake) == sorted([*rows, (dt.date(2026, 3, 1), 7, b"late"), (dt.date(2026, 3, 9), 8, b"new")])
    write_table(lake, late, *TABLE, mode="overwrite_partitions", partition_by=["day"])
    assert [r for r in content(lake) if r[0].day in (1, 9)] == [(dt.date(2026, 3, 1), 7, b"late"), (dt.date(2026, 3, 9), 8, b"new")]
    assert len(content(lake)) == len(rows) - 100 + 2


def test_sizes():
    assert files_needed(1, 5) is None and files_needed(1, 9 * ONE_FILE) is None
    assert files_needed(2, ONE_FILE) == 1
    assert files_needed(3, 3 * LEAST_FILE) is None
    assert files_needed(100, 10 * ONE_FILE) == 10


def test_an_overwritten_table_may_have_other_columns(spark):
    lake = fresh_lake(spark)
    write_table(lake, spark.createDataFrame([(1, "x")], "a int, b string"), "gold", "t")
    write_table(lake, spark.createDataFrame([(2, 3.5)], "a int, c double"), "gold", "t")
    assert read_table(lake, "gold", "t").collect() == [(2, 3.5)] and read_table(lake, "gold", "t").columns == ["a", "c"]
    with pytest.raises(ValueError, match="columns"):
        write_table(lake, spark.createDataFrame([(2,)], "a int"), "gold", "t", mode="append")
    write_table(lake, spark.createDataFrame([(4.5, 5)], "c double, a int"), "gold", "t", mode="append")
    assert read_table(lake, "gold", "t").agg(F.sum("a"), F.sum("c")).first() == (7, 8.0)
