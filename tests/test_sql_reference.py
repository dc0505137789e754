"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from factloom.plans import activity, engagement, facts, graph, maintenance, maps, reduced

from compare import assert_same

SET_BASED = [
    (activity.daily_active_users, activity.DAILY_ACTIVE_USERS_SQL),
    (activity.users_cumulated, activity.USERS_CUMULATED_SQL),
    (activity.restate_users_cumulated, activity.RESTATE_USERS_CUMULATED_SQL),
    (activity.hosts_cumulated, activity.HOSTS_CUMULATED_SQL),
    (activity.host_activity_streaks, activity.HOST_ACTIVITY_STREAKS_SQL),
    (activity.snapshot_counts, activity.SNAPSHOT_COUNTS_SQL),
    (activity.explode_active_dates, activity.EXPLODE_ACTIVE_DATES_SQL),
    (activity.event_timeline, activity.EVENT_TIMELINE_SQL),
    (activity.host_minute_hits, activity.HOST_MINUTE_HITS_SQL),
    (activity.late_hit_losses, activity.LATE_HIT_LOSSES_SQL),
    (activity.activity_calendar, activity.ACTIVITY_CALENDAR_SQL),
    (activity.activity_bit_values, activity.ACTIVITY_BIT_VALUES_SQL),
    (activity.activity_mask, activity.ACTIVITY_MASK_SQL),
    (activity.activity_mask_yesterday, activity.ACTIVITY_MASK_YESTERDAY_SQL),
    (activity.active_user_flags, activity.ACTIVE_USER_FLAGS_SQL),
    (activity.host_activity_mask, activity.HOST_ACTIVITY_MASK_SQL),
    (maps.device_browser_conflicts, maps.DEVICE_BROWSER_CONFLICTS_SQL),
    (engagement.daily_active_totals, engagement.DAILY_ACTIVE_TOTALS_SQL),
    (engagement.user_retention, engagement.USER_RETENTION_SQL),
    (engagement.user_churn, engagement.USER_CHURN_SQL),
    (engagement.user_growth_accounting, engagement.USER_GROWTH_ACCOUNTING_SQL),
    (engagement.user_sessions, engagement.USER_SESSIONS_SQL),
    (facts.team_season_records, facts.TEAM_SEASON_RECORDS_SQL),
    (facts.player_team_stints, facts.PLAYER_TEAM_STINTS_SQL),
    (facts.screen_box_scores, facts.SCREEN_BOX_SCORES_SQL),
    (facts.cluster_web_events, facts.CLUSTER_WEB_EVENTS_SQL),
    (maintenance.rebuild_activity_tables, maintenance.REBUILD_ACTIVITY_TABLES_SQL),
    (graph.player_triangles, graph.PLAYER_TRIANGLES_SQL),
    (engagement.signup_funnel, engagement.SIGNUP_FUNNEL_SQL),
    (engagement.attribute_anonymous_hits, engagement.ATTRIBUTE_ANONYMOUS_HITS_SQL),
    (activity.roll_over_user_activity, activity.ROLL_OVER_USER_ACTIVITY_SQL),
    (facts.dedupe_web_events, facts.DEDUPE_WEB_EVENTS_SQL),
    (facts.load_web_events, facts.LOAD_WEB_EVENTS_SQL),
    (facts.dedupe_devices, facts.DEDUPE_DEVICES_SQL),
    (facts.dedupe_teams, facts.DEDUPE_TEAMS_SQL),
    (facts.dedupe_game_detail_rows, facts.DEDUPE_GAME_DETAIL_ROWS_SQL),
    (facts.duplicate_game_detail_keys, facts.DUPLICATE_GAME_DETAIL_KEYS_SQL),
    (facts.dedupe_game_details, facts.DEDUPE_GAME_DETAILS_SQL),
    (facts.fact_game_details, facts.FACT_GAME_DETAILS_SQL),
    (facts.fact_key_violations, facts.FACT_KEY_VIOLATIONS_SQL),
    (facts.player_absence, facts.PLAYER_ABSENCE_SQL),
    (graph.game_vertices, graph.GAME_VERTICES_SQL),
    (graph.player_vertices, graph.PLAYER_VERTICES_SQL),
    (graph.team_vertices, graph.TEAM_VERTICES_SQL),
    (graph.plays_in_edges, graph.PLAYS_IN_EDGES_SQL),
    (graph.player_pair_edges, graph.PLAYER_PAIR_EDGES_SQL),
    (graph.graph_vertices, graph.GRAPH_VERTICES_SQL),
    (graph.graph_edges, graph.GRAPH_EDGES_SQL),
    (graph.game_vertex_key_violations, graph.GAME_VERTEX_KEY_VIOLATIONS_SQL),
    (graph.dangling_edges, graph.DANGLING_EDGES_SQL),
    (graph.edges_with_subject, graph.EDGES_WITH_SUBJECT_SQL),
    (graph.max_points_per_player, graph.MAX_POINTS_PER_PLAYER_SQL),
    (graph.player_plays_against_edges, graph.PLAYER_PLAYS_AGAINST_EDGES_SQL),
    (graph.edge_type_counts, graph.EDGE_TYPE_COUNTS_SQL),
    (maps.user_browser_activity, maps.USER_BROWSER_ACTIVITY_SQL),
    (maps.user_devices_cumulated, maps.USER_DEVICES_CUMULATED_SQL),
    (maps.upsert_user_devices, maps.UPSERT_USER_DEVICES_SQL),
    (maps.explode_activity_map, maps.EXPLODE_ACTIVITY_MAP_SQL),
    (maps.datelist_int, maps.DATELIST_INT_SQL),
    (reduced.user_daily_hits, reduced.USER_DAILY_HITS_SQL),
    (reduced.host_daily_metrics, reduced.HOST_DAILY_METRICS_SQL),
    (reduced.user_array_metrics, reduced.USER_ARRAY_METRICS_SQL),
    (reduced.user_array_metrics_span, reduced.USER_ARRAY_METRICS_SPAN_SQL),
    (reduced.hosts_reduced_activity, reduced.HOSTS_REDUCED_ACTIVITY_SQL),
    (reduced.reduce_preview, reduced.REDUCE_PREVIEW_SQL),
    (reduced.array_length_histogram, reduced.ARRAY_LENGTH_HISTOGRAM_SQL),
    (reduced.array_length_pairs, reduced.ARRAY_LENGTH_PAIRS_SQL),
    (reduced.sum_metric_arrays, reduced.SUM_METRIC_ARRAYS_SQL),
    (reduced.expand_to_daily, reduced.EXPAND_TO_DAILY_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", SET_BASED, ids=_id)
def test_matches_sql(spark, sf001, case):
    job, sql = case
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("case", SET_BASED, ids=_id)
def test_matches_sql_on_odd_rows(spark, data_root, case):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table set with odd rows")
    job, sql = case
    assert_same(job(spark, odd), odd, sql)
