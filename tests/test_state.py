"""State tables: what a daily step moves, and what another session finds."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

import pytest

from factloom.operators import cumulative, reduced
from factloom.plans import activity
from factloom.plans import reduced as reduced_jobs
from factloom.sources.schemas import ARRAY_METRICS, USERS_CUMULATED
from factloom.sources.state import StateTable
from factloom.sources.tables import kept_buckets

from rows import hit, web_events

FIRST, SECOND = dt.date(2023, 1, 1), dt.date(2023, 1, 2)


def table(spark, path):
    return StateTable(spark, path, USERS_CUMULATED, "user_id", ["snapshot_date"])


def test_a_step_moves_the_days_rows_only(spark, scratch):
    events = web_events(spark, [hit(u, 1) for u in range(50)] + [hit(u, 2) for u in range(40, 60)])
    activity.run_user_steps(spark, events, f"{scratch}/t", FIRST, FIRST)
    spark.sql(f"DROP TABLE {table(spark, f'{scratch}/t').name}")  # what a new session starts with
    state = table(spark, f"{scratch}/t")
    today = activity.user_days(events, SECOND, SECOND)
    step = cumulative.cumulate_step(state.read(snapshot_date=FIRST), today, "user_id", SECOND)
    plan = io.StringIO()
    with redirect_stdout(plan):
        step.explain()
    stored, new = plan.getvalue().split("SortMergeJoin")[1].split("Bucketed: true")
    assert "Exchange" not in stored and "Exchange" in new
    activity.run_user_steps(spark, events, f"{scratch}/t", FIRST, SECOND)
    found = {int(r.user_id): r.dates_active for r in spark.read.parquet(f"{scratch}/t").where("snapshot_date = '2023-01-02'").collect()}
    assert found == {u: [d for d, users in [(SECOND, range(40, 60)), (FIRST, range(50))] if u in users] for u in range(60)}


def test_month_arrays_have_buckets_for_their_users_not_for_the_session(spark, scratch):
    daily = spark.createDataFrame([(Decimal(u), FIRST, 1) for u in range(50)], "user_id decimal(38,0), event_date date, num_site_hits long")
    reduced_jobs.user_array_step(spark, daily, f"{scratch}/t", FIRST)
    state = StateTable(spark, f"{scratch}/t", ARRAY_METRICS, "user_id", reduced_jobs.ARRAY_PARTITIONS)
    assert kept_buckets(spark, state.path, lambda: 0) == 4 < int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = io.StringIO()
    with redirect_stdout(plan):
        reduced.reduce_step(state.read(), state.dealt(daily), "user_id", SECOND, reduced_jobs.HITS).explain()
    stored, new = plan.getvalue().split("SortMergeJoin")[1].split("Bucketed: true")
    assert "Exchange" not in stored and "Exchange" in new


def test_a_partition_without_rows_is_emptied(spark, scratch):
    state = table(spark, f"{scratch}/t")
    rows = spark.range(2).selectExpr("cast(id as decimal(38,0)) as user_id", "array(date'2023-01-01') as dates_active", "date'2023-01-01' as snapshot_date")
    state.replace(rows, snapshot_date=FIRST)
    assert state.read(snapshot_date=FIRST).count() == 2
    state.replace(rows.where("user_id = 5"), snapshot_date=FIRST)
    state.replace(rows.limit(0), snapshot_date=SECOND)
    assert state.read(snapshot_date=FIRST).count() == state.read(snapshot_date=SECOND).count() == 0


def test_a_table_without_buckets_is_refused(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError, match="without buckets"):
        table(spark, f"{scratch}/t")
