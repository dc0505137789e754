"""Active totals, churn, retention and estimates against brute-force counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from factloom.operators import engagement
from factloom.plans import engagement as engagement_jobs
from factloom.sources.schemas import DECIMAL_ID

START, END = dt.date(2023, 1, 1), dt.date(2023, 3, 31)


def random_pairs(seed: int = 7, users: int = 60):
    rnd = random.Random(seed)
    pairs = set()
    for u in range(users):
        first = rnd.randrange(0, 89)
        for d in range(first, 90):
            if rnd.random() < (0.6 if u % 5 == 0 else 0.08):
                pairs.add((u, START + dt.timedelta(days=d)))
        pairs.add((u, START + dt.timedelta(days=first)))
    return sorted(pairs)


def pairs_df(spark, pairs):
    rows = [(Decimal(u), d) for u, d in pairs]
    return spark.createDataFrame(rows, f"user_id {DECIMAL_ID.simpleString()}, date_active date")


def days():
    return [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]


def test_active_totals_match_brute_force(spark):
    pairs = random_pairs()
    by_day = defaultdict(set)
    for u, d in pairs:
        by_day[d].add(u)
    got = {r.snapshot_date: r for r in engagement.active_totals(spark, pairs_df(spark, pairs), START, END).collect()}
    assert set(got) == set(days())
    for d in days():
        def window(w):
            return len(set().union(*[by_day[d - dt.timedelta(days=k)] for k in range(w)]))
        r = got[d]
        assert (r.daily_active_users, r.weekly_active_users, r.monthly_active_users) == (window(1), window(7), window(31))


def test_churn_matches_brute_force(spark):
    pairs = random_pairs(seed=11)
    active = defaultdict(set)
    for u, d in pairs:
        active[u].add(d)

    def monthly(u, d):
        return any(d - dt.timedelta(days=k) in active[u] for k in range(31))

    start = dt.date(2023, 2, 1)
    got = {r.snapshot_date: r for r in engagement.user_churn(spark, pairs_df(spark, pairs), start, END).collect()}
    for d in [start + dt.timedelta(days=i) for i in range((END - start).days + 1)]:
        prev = {u for u in active if monthly(u, d - dt.timedelta(days=1))}
        churned = {u for u in prev if not monthly(u, d)}
        r = got[d]
        assert (r.prev_monthly_active_users, r.churned_users) == (len(prev), len(churned))
        assert r.churn_rate == (len(churned) / len(prev) if prev else None)


def test_retention_matches_brute_force(spark):
    pairs = random_pairs(seed=3)
    first = {}
    for u, d in pairs:
        first[u] = min(first.get(u, d), d)
    active = set(pairs)
    got = {(r.cohort_date, r.day_offset): r for r in engagement.user_retention(pairs_df(spark, pairs), END).collect()}
    cohorts = defaultdict(set)
    for u, c in first.items():
        cohorts[c].add(u)
    expected = {}
    for c, users in cohorts.items():
        for k in range(31):
            if c + dt.timedelta(days=k) <= END:
                kept = sum(1 for u in users if (u, c + dt.timedelta(days=k)) in active)
                expected[(c, k)] = (len(users), kept)
    assert {key: (r.cohort_size, r.retained_users) for key, r in got.items()} == expected
    assert all(r.retention_rate == 1.0 for (c, k), r in got.items() if k == 0)


def test_estimates_within_tolerance(spark, sf001):
    est = {r.event_date: r.estimated_users for r in engagement_jobs.approx_daily_active_users(spark, sf001).collect()}
    exact = {
        r.d: r.n
        for r in engagement_jobs.web_events(spark, sf001)
        .where(F.col("user_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("d"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= max(0.05 * n, 2)
    host_est = engagement_jobs.approx_host_monthly_users(spark, sf001).collect()
    ev = engagement_jobs.web_events(spark, sf001).where("user_id IS NOT NULL AND device_id IS NOT NULL AND host IS NOT NULL")
    host_exact = {
        (r.host, r.m): r.n
        for r in ev.groupBy("host", F.trunc(F.to_date("event_time"), "month").alias("m"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert {(r.host, r.month_start) for r in host_est} == set(host_exact)
    for r in host_est:
        n = host_exact[(r.host, r.month_start)]
        tol = 0.05 * n if n >= 1000 else max(0.10 * n, 2)
        assert abs(r.estimated_users - n) <= tol


def test_growth_accounting_by_hand(spark):
    pairs = [(1, 1), (1, 1), (1, 2), (1, 4), (2, 3), (2, 4)]
    frame = spark.createDataFrame([(u, dt.date(2023, 1, d)) for u, d in pairs], "user_id long, date_active date")
    rows = engagement.growth_accounting(spark, frame, dt.date(2023, 1, 1), dt.date(2023, 1, 6)).orderBy("snapshot_date").collect()
    # new, retained, resurrected, churned, dormant
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 0, 0, 0), (0, 1, 0, 0, 0), (1, 0, 0, 1, 0), (0, 1, 1, 0, 0), (0, 0, 0, 2, 0), (0, 0, 0, 0, 2)]
