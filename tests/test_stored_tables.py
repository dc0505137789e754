"""Layout, appends, rebuilds and erasing on small stored tables."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factloom.plans import facts, maintenance
from factloom.sources.appends import DeclaredTable, append_delivery
from factloom.sources.checks import TableCheckError
from factloom.sources.schemas import USERS_CUMULATED
from factloom.sources.tables import overwrite_table, replace_partitions
from factloom.sources.versions import new_build, publish, published

from rows import hit, web_events


def test_each_search_skips_most_files(spark, scratch, data_root):
    facts.cluster_web_events(spark, f"{data_root}/sf0.1", scratch, files=128)
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{scratch}/web_events/*.parquet")]
    assert len(files) > 100
    names = [files[0].schema.column(k).name for k in range(6)]
    rows = spark.read.parquet(f"{data_root}/sf0.1/web_events.parquet").select("user_id", "host", "event_time").dropna().orderBy(F.xxhash64("event_time")).limit(60).collect()
    for column in ["user_id", "host", "event_time"]:
        k, read = names.index(column), 0
        for row in rows:
            for file in files:
                stats = [file.row_group(g).column(k).statistics for g in range(file.num_row_groups)]
                read += any(not s.has_min_max or s.min <= row[column] <= s.max for s in stats)
        assert read / len(rows) / len(files) < 0.4, column


def test_appends_by_name(spark, scratch):
    table = DeclaredTable("test_appends_by_name", f"{scratch}/t", {"id": "bigint", "name": "string DEFAULT 'none'", "size": "int DEFAULT 7"}, "id")
    append_delivery(spark, table, spark.createDataFrame([(5, 1), (5, 1), (None, 2)], "size int, id long"))
    append_delivery(spark, table, spark.createDataFrame([("3", None, "12"), ("1", "again", "3")], "id string, name string, size string"))
    expected = [(1, "none", 5), (2, "none", None), (3, None, 12)]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == expected
    for bad in [
        spark.createDataFrame([(8, "1"), (9, "n/a")], "id long, size string"),
        spark.createDataFrame([(8, 2**40)], "id long, size long"),
        spark.createDataFrame([(8, 1)], "id long, weight int"),
        spark.createDataFrame([("x",)], "name string"),
    ]:
        with pytest.raises(TableCheckError):
            append_delivery(spark, table, bad)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == expected


def snapshots(spark, days):
    rows = [(Decimal(u), [dt.date(2023, 1, d)], dt.date(2023, 1, d)) for u, d in days]
    return spark.createDataFrame(rows, USERS_CUMULATED)


def test_a_failed_rebuild_keeps_the_old_table(spark, scratch):
    overwrite_table(snapshots(spark, [(1, 1), (1, 2)]), f"{scratch}/t", ["snapshot_date"])
    fails = snapshots(spark, [(3, 1)]).withColumn("dates_active", F.raise_error(F.lit("stop")).cast("array<date>"))
    with pytest.raises(Exception, match="stop"):
        overwrite_table(fails, f"{scratch}/t", ["snapshot_date"])
    assert spark.read.parquet(f"{scratch}/t").count() == 2
    overwrite_table(snapshots(spark, [(3, 1)]), f"{scratch}/t", ["snapshot_date"])
    assert [int(r.user_id) for r in spark.read.parquet(f"{scratch}/t").collect()] == [3]


def test_readers_see_complete_builds_only(spark, scratch):
    assert published(spark, scratch) is None
    first, second = new_build(scratch), new_build(scratch)
    publish(spark, scratch, first)
    assert published(spark, scratch) == first
    publish(spark, scratch, second)
    assert published(spark, scratch) == second
    with pytest.raises(ValueError):
        maintenance.rebuild_activity_tables(spark, scratch, scratch, dt.date(2023, 2, 1), dt.date(2023, 1, 1))


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (200, 2)])  # many copies of one hit collapse before they are dealt out
def test_loading_shuffles_each_hit_once(spark, scratch, monkeypatch, copies, shuffles):
    plans = []

    def write(rows, path, partition_by):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace_partitions(rows, path, partition_by)

    monkeypatch.setattr(facts, "replace_partitions", write)
    hits = [hit(1, 1)] * copies + [hit(None, 1)] * 2 + [hit(1, 2), hit(2, 2)]
    facts.write_web_events(web_events(spark, hits), scratch)
    assert plans[0].count("Exchange ") == shuffles
    stored = pq.read_table(scratch)
    assert sorted((str(u), str(d)) for u, d in zip(stored["user_id"].to_pylist(), stored["event_date"].to_pylist())) == [
        ("1", "2023-01-01"), ("1", "2023-01-02"), ("2", "2023-01-02"), ("None", "2023-01-01")
    ]


def test_erasing_is_finished_after_a_stop(spark, scratch):
    big = 2**80 + 1  # more digits than a double keeps
    web_events(spark, [hit(big, 1), hit(big + 1, 1), hit(None, 1), hit(big, 2)]).write.parquet(f"{scratch}/web_events.parquet")
    root = f"{scratch}/tables"
    facts.load_web_events(spark, scratch, root)
    overwrite_table(snapshots(spark, [(big, 1), (big, 2), (5, 2)]), f"{root}/users_cumulated", ["snapshot_date"])
    tables = {name: table for name, table in maintenance.user_tables(root).items() if name in ("load_web_events", "users_cumulated")}
    asked = spark.createDataFrame([(Decimal(big),), (Decimal(big),), (Decimal(99),)], "user_id decimal(38,0)")
    first = {"load_web_events": tables["load_web_events"]}
    maintenance.erase_users(spark, asked, first, f"{scratch}/log")  # stops before the second table
    for _ in range(2):
        report = {r.table_name: tuple(r)[1:] for r in maintenance.erase_users(spark, asked, tables, f"{scratch}/log").collect()}
        assert report == {"load_web_events": (4, 2, 2), "users_cumulated": (3, 2, 1)}
    for table in tables.values():
        stored = pq.read_table(table.path).column("user_id").to_pylist()
        assert big not in stored
    again = {r.table_name: r.rows_removed for r in maintenance.erase_users(spark, asked, tables, f"{scratch}/log2").collect()}
    assert again == {"load_web_events": 0, "users_cumulated": 0}
