"""Stored summaries against exact counts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from factloom.plans import summaries as jobs

from compare import assert_same, duckdb_rows
from rows import web_events


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audiences_equal_distinct_counts(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(jobs.host_audience_by_period(spark, folder), folder, jobs.HOST_AUDIENCE_BY_PERIOD_SQL)


def test_merged_quantiles_are_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    _, rows = duckdb_rows(folder, "SELECT CAST(event_time AS DATE), count(*) FROM web_events WHERE user_id IS NOT NULL GROUP BY user_id, 1")
    values = defaultdict(list)
    for day, hits in rows:
        values["day", day].append(hits)
        values["month", day.replace(day=1)].append(hits)
    found = jobs.user_hits_distribution(spark, folder).collect()
    assert {(r.period, r.period_start) for r in found} == set(values)
    for r in found:
        period = values[r.period, r.period_start]
        assert r.num_values == len(period) and r.p50 <= r.p90 <= r.p99
        for q, estimate in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert estimate in period
            assert sum(v <= estimate for v in period) >= (q - 0.005) * len(period)
            assert sum(v < estimate for v in period) <= (q + 0.005) * len(period)


def test_shared_users_are_close(spark, data_root, scratch):
    _, rows = duckdb_rows(os.path.join(data_root, "sf0.01"), """
        SELECT DISTINCT host, CAST(date_trunc('month', event_time) AS DATE), user_id FROM web_events
        WHERE user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL""")
    users = defaultdict(set)
    for host, month, user in rows:
        users[host, month].add(user)
    found = {(r.host, r.month_a, r.month_b): r.shared_users for r in jobs.host_returning_users(spark, os.path.join(data_root, "sf0.01")).collect()}
    pairs = {(h, a, b) for h, a in users for g, b in users if h == g and a < b}
    assert set(found) == pairs
    for (host, a, b), estimate in found.items():
        first, second = users[host, a], users[host, b]
        assert abs(estimate - len(first & second)) <= max(2, 0.05 * len(first | second))
