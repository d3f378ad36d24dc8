"""Check jobs against hand-calculated results at day, week and month boundaries. All input rows are synthetic."""

from datetime import datetime

import pytest

from factloom.catalog import JOBS
from tests.comparison import assert_rows
from tests.sample_data import detail, event, game, jan


@pytest.fixture
def job(spark, sources):
    return lambda name, options=None, **tables: JOBS[name](
        spark, sources(**tables), **(options or {})
    )


def value_changes_by_day(df, date_column, *columns):
    """Return the values for the first day and each day they change, keyed by ``jan`` day number."""
    rows = sorted(map(tuple, df.select(date_column, *columns).collect()))
    assert [row[0] for row in rows] == [jan(day) for day in range(46 - len(rows), 46)]
    changed_rows = (
        row
        for prev_row, row in zip([(), *rows], rows, strict=False)
        if prev_row[1:] != row[1:]
    )
    return {(row[0] - jan(0)).days: row[1:] for row in changed_rows}


def test_active_user_counts_use_1_7_and_31_day_windows(job):
    counts_df = job(
        "active_user_counts", web_events=[event(1, "2023-01-03 23:59:59.999999")]
    )
    assert value_changes_by_day(
        counts_df, "snapshot_date", "daily_active", "weekly_active", "monthly_active"
    ) == {
        1: (0, 0, 0),
        3: (1, 1, 1),
        4: (0, 1, 1),
        10: (0, 0, 1),
        34: (0, 0, 0),
    }


def test_activity_flags_at_week_and_month_boundaries(job):
    flags_df = job(
        "user_activity_flags",
        web_events=[event(day, day) for day in (31, 30, 25, 24, 1)],
    )
    assert_rows(
        flags_df.select("user_id", "daily_active", "weekly_active", "monthly_active"),
        [
            ("31", True, True, True),
            *(
                (user_id, False, user_id > "24", True)
                for user_id in ("30", "25", "24", "1")
            ),
        ],
    )


def test_retention_compares_adjacent_weeks(job):
    retention_df = job(
        "weekly_retention_churn", web_events=[event(1, 1), event(1, 14), event(2, 1)]
    )
    assert value_changes_by_day(
        retention_df, "snapshot_date", "previous_users", "retained_users", "churn_rate"
    ) == {
        1: (0, 0, None),
        8: (2, 0, 1.0),
        14: (2, 1, 0.5),
        15: (0, 0, None),
        21: (1, 0, 1.0),
        28: (0, 0, None),
    }


def test_user_transitions_through_all_growth_states(job):
    states_df = job(
        "user_growth_accounting", web_events=[event(1, day) for day in (0, 2, 3, 6)]
    )
    assert value_changes_by_day(states_df, *states_df.columns) == {
        1: (0, 0, 0, 0, 0),
        2: (1, 0, 0, 0, 0),
        3: (0, 1, 0, 0, 0),
        4: (0, 0, 0, 1, 0),
        5: (0, 0, 0, 0, 1),
        6: (0, 0, 1, 0, 0),
        7: (0, 0, 0, 1, 0),
        8: (0, 0, 0, 0, 1),
    }


def test_cohorts_begin_on_sunday(job):
    cohorts_df = job(
        "cohort_retention",
        web_events=[event(1, 35), event(1, 43), event(2, 29), event(3, 36)],
    )
    first_cohort = [
        (jan(29), 0, 2, 2, 1.0),
        (jan(29), 1, 2, 0, 0.0),
        (jan(29), 2, 2, 1, 0.5),
    ]
    assert_rows(
        cohorts_df, [*first_cohort, (jan(36), 0, 1, 1, 1.0), (jan(36), 1, 1, 0, 0.0)]
    )


def test_rolling_week_spans_month_boundary(job):
    events = [
        event(1, 28),
        event(1, 28, received=29),
        event(1, 34),
        event(2, 34),
        event(3, 34, device=None),
    ]
    rolling_df = job("host_rolling_week", web_events=events)
    assert value_changes_by_day(
        rolling_df, "event_date", "site_hits", "hits_7d", "users_7d", "week_ratio"
    ) == {
        28: (1, 1, 1, None),
        29: (0, 1, 1, None),
        34: (2, 3, 2, None),
        35: (0, 2, 2, 2.0),
        41: (0, 0, 0, 0.0),
    }


def test_backfill_forward_fills_inactive_days_within_target_month(job):
    result_df = job(
        "user_activity_backfill",
        web_events=[event(1, day) for day in (0, 29, 31, 31, 32)],
    )
    assert_rows(
        result_df,
        [
            ("1", jan(29), [jan(29)]),
            ("1", jan(30), [jan(29)]),
            ("1", jan(31), [jan(31), jan(29)]),
        ],
    )


def test_daily_upsert_starts_new_array_at_month_boundary(job):
    events = [
        event(1, "2023-01-31 23:59:59"),
        event(1, "2023-02-01 00:00"),
        event(2, 30),
        event(2, 30),
        event(2, 34),
    ]
    arrays_df = job("user_hit_arrays_daily_upsert", web_events=events)
    assert_rows(
        arrays_df.selectExpr("int(user_id)", "month_start", "metric_array"),
        [
            (1, jan(1), [0.0] * 30 + [1.0]),
            (1, jan(32), [1.0, 0.0]),
            (2, jan(1), [0.0] * 29 + [2.0, 0.0]),
        ],
    )


def test_host_arrays_count_distinct_events_and_users(job):
    events = [
        event(1, 1),
        event(1, 1, received=3),
        event(1, 1, url="/b"),
        event(2, 31),
        event(2, 32),
        event(None, 2),
    ]
    arrays_df = job("host_reduced_activity_load", web_events=events)
    assert_rows(
        arrays_df,
        [("a", jan(1), "site_hits", [1.0, *[0.0] * 29, 1.0], [2.0, *[0.0] * 29, 1.0])],
    )


def test_streak_spans_month_boundary_and_resets_after_inactive_day(job):
    result_df = job(
        "host_activity_streaks",
        web_events=[event(1, day) for day in (31, 32, 34)] + [event(None, 33)],
    )
    assert_rows(
        result_df,
        [
            ("a", jan(31), [jan(31)]),
            ("a", jan(32), [jan(32), jan(31)]),
            ("a", jan(34), [jan(34)]),
        ],
    )


def test_browser_activity_maps_encode_dates_as_strings_and_integers(job):
    tables = {
        "web_events": [
            event(1, 33),
            event(1, 4),
            event(1, 4, device=11),
            event(2, 4, device=12),
        ],
        "devices": [
            (10, "b", "x", None),
            (10, "b", "y", None),
            (11, "b", None, None),
            (11, "C", None, None),
        ],
    }
    expected_dates = '{"C":["2023-01-04"],"b":["2023-01-04","2023-02-02"]}'
    assert_rows(
        job("user_devices_load", **tables).select("activity"), [(expected_dates,)]
    )
    expected_date_ints = '{"C":[20230104],"b":[20230104,20230202]}'
    assert_rows(
        job("user_devices_datelist_int", **tables).select("datelist_int"),
        [(expected_date_ints,)],
    )


def test_subtotals_count_distinct_users_and_are_separate_from_null_browser(job):
    events = [event(1, 31), event(1, 32), event(1, 32, device=99)]
    totals_df = job(
        "host_browser_totals",
        web_events=events,
        devices=[(10, "B", None, None), (10, "A", None, None)],
    )
    assert_rows(
        totals_df.filter("NOT by_host").select(
            "month_start", "by_browser", "browser_type", "num_hits", "num_users"
        ),
        [
            *[
                (None, False, None, 3, 1),
                (None, True, "A", 2, 1),
                (None, True, None, 1, 1),
            ],
            *[(jan(1), False, None, 1, 1), (jan(1), True, "A", 1, 1)],
            *[
                (jan(32), False, None, 2, 1),
                (jan(32), True, "A", 1, 1),
                (jan(32), True, None, 1, 1),
            ],
        ],
    )


def test_pagination_preserves_duplicate_timestamps(job):
    early_ts, repeated_ts, late_ts = (
        datetime(2023, 1, 1, 5, minute) for minute in (0, 1, 59)
    )
    events = [event(1, str(ts)) for ts in (late_ts, *[repeated_ts] * 9, early_ts)]
    pages_df = job("host_hourly_timeline", {"page_size": 4}, web_events=events)
    expected = [
        (5, 1, [early_ts, *[repeated_ts] * 3]),
        (5, 2, [repeated_ts] * 4),
        (5, 3, [repeated_ts, repeated_ts, late_ts]),
    ]
    assert_rows(pages_df.select("event_hour", "page", "activity_list"), expected)


def test_player_pair_has_one_edge_per_edge_type(job):
    teammates = [
        detail(1, 1, 9, pts=2),
        detail(1, 1, 10, pts=5),
        detail(1, 1, 10, pts=6),
    ]
    opponents = [
        detail(2, 1, 9),
        detail(2, 2, 10, pts=1),
        detail(3, 1, 9, abbreviation=None),
        detail(3, 1, 10, pts=3),
    ]
    edges_df = job("player_pair_edges_load", game_details=teammates + opponents)
    assert_rows(
        edges_df.select(
            "subject_identifier", "object_identifier", "edge_type", "properties"
        ),
        [
            (
                "10",
                "9",
                "shares_team",
                '{"num_games":1,"subject_points":5,"object_points":2}',
            ),
            (
                "10",
                "9",
                "plays_against",
                '{"num_games":2,"subject_points":4,"object_points":null}',
            ),
        ],
    )


def test_box_score_reconciliation_reports_each_status(job):
    games = [game(1, 1), game(2, 2), game(3, 3, points=(None, 90)), game(4, 4)]
    details = [
        detail(1, 1, 7, 90),
        detail(1, 1, 7, 91),
        detail(1, 1, 8, 9),
        detail(1, 2, 9, 90),
    ]
    details += [detail(game_id, 1, 7, 99) for game_id in (2, 3, 5)]
    assert_rows(
        job("box_score_reconciliation", games=games, game_details=details).drop(
            "pts_home", "pts_away"
        ),
        [
            (1, 99, 90, "match"),
            (2, 99, None, "mismatch"),
            (3, 99, None, "unscored"),
            (4, None, None, "no_details"),
            (5, None, None, "no_game"),
        ],
    )


def test_daily_step_prepends_date_and_carries_forward_inactive_hosts(job):
    events = [event(1, 31), event(1, 32), event(1, 33), event(1, 5, host="")]
    snapshot_df = job("host_activity_daily_step", web_events=events)
    assert_rows(
        snapshot_df, [("a", jan(32), [jan(32), jan(31)]), ("", jan(32), [jan(5)])]
    )


def test_completed_day_flags_exclude_snapshot_date(job):
    flags_df = job(
        "user_activity_flags_finished_days",
        web_events=[event(day, day) for day in (31, 30, 24, 23)],
    )
    expected = [
        ("31", False, False),
        ("30", True, True),
        ("24", False, True),
        ("23", False, False),
    ]
    assert_rows(flags_df.select("user_id", "daily_active", "weekly_active"), expected)


def test_sums_daily_hits_for_first_three_days(job):
    totals_df = job(
        "first_days_hit_totals",
        web_events=[event(1, day) for day in (0, 1, 3, 3, 4)] + [event(2, 3)],
    )
    assert_rows(
        totals_df.select("daily_date", "total_daily_hits"),
        [(jan(1), 1.0), (jan(2), 0.0), (jan(3), 3.0)],
    )


def test_timeline_splits_at_midnight_and_preserves_duplicates(job):
    times = [
        datetime(2023, 1, 1, 2),
        datetime(2023, 1, 1, 2),
        datetime(2023, 1, 1, 23, 59, 59),
        datetime(2023, 1, 2),
    ]
    timeline_df = job(
        "host_event_timeline",
        web_events=[event(None, str(ts)) for ts in reversed(times)],
    )
    assert_rows(timeline_df, [("a", jan(1), times[:3]), ("a", jan(2), times[3:])])


def test_duplicate_device_keys_cause_join_fanout(job):
    tables = {
        "web_events": [
            event(1, 1),
            event(1, 1, url="/b"),
            event(1, 2),
            event(None, 2),
            event(1, 2, device=11),
        ],
        "devices": [
            (10, "A", "x", None),
            (10, "A", "x", None),
            (10, "A", "y", None),
            (12, None, None, None),
        ],
    }
    assert_rows(
        job("user_browser_activity", **tables).drop("user_id"),
        [("A", 4, [jan(1), jan(2)])],
    )
    expected_coverage = [
        (10, "matched", 4, 2, 1),
        (11, "unlisted", 1, 0, 0),
        (12, "unused", 0, 1, 0),
    ]
    assert_rows(job("device_join_coverage", **tables), expected_coverage)


def test_activity_reconciliation_reports_mismatched_dates(job):
    mismatches_df = job(
        "stored_activity_reconciliation",
        stored_user_snapshots=[
            ("1", [jan(9)], jan(40)),
            ("1", [jan(59), None, jan(32)], jan(41)),
        ],
        stored_metric_arrays=[
            (1, jan(32), "site_hits", [1.0, float("nan"), 2.0, *[0.0] * 25, 5.0])
        ],
        stored_device_activity=[
            (1, '{"A":{"x":1,"x":2},"A":["2023-02-01","2023-02-03"]}')
        ],
    )
    assert_rows(
        mismatches_df,
        [("1", jan(34), False, True, True), ("1", jan(59), True, False, False)],
    )


def test_player_absence_spells_team_stints_and_season_splits(job):
    tables = {
        "games": [game(game_id, game_id) for game_id in (1, 2, 3, 4)],
        "game_details": [
            detail(1, 1, 7, 10, fgm=1, fga=4),
            detail(2, 1, 7, comment="DNP"),
            detail(3, 2, 7, comment="NWT"),
            detail(4, 1, 7, 5, comment="dnp", fgm=3, fga=4),
        ],
    }
    assert_rows(
        job("player_absence_spells", **tables), [(7, 1, jan(2), jan(3), 2, False)]
    )
    expected_stints = [
        (7, 1, 1, jan(1), jan(3), 2),
        (7, 2, 2, jan(3), jan(4), 1),
        (7, 3, 1, jan(4), None, 1),
    ]
    assert_rows(job("player_team_stints", **tables), expected_stints)
    expected_splits = [
        ("home", 3, 2, 15, 7.5, 0.5),
        ("away", 1, 0, None, None, None),
        ("all", 4, 2, 15, 7.5, 0.5),
    ]
    assert_rows(
        job("player_season_splits", **tables).drop("player_id", "season"),
        expected_splits,
    )


def test_handles_exact_duplicates_conflicting_rows_and_same_day_games(job):
    details = [
        detail(1, 1, 7, 4),
        detail(1, 1, 7, 4),
        detail(1, 1, 7, 3),
        detail(2, 1, 7, 1),
        detail(2, None, 8),
    ]
    tables = {"games": [game(1, 1), game(2, 1)], "game_details": details}
    assert_rows(job("game_details_dedup", **tables), details[1:])
    assert_rows(job("game_details_duplicate_keys", **tables), [(1, 1, 7, 3, 2)])
    expected_violations = [
        (jan(1), 1, 7, "duplicate_key", 2),
        (jan(1), None, 8, "null_key", 1),
    ]
    assert_rows(job("fact_key_violations", **tables), expected_violations)
    assert_rows(
        job("player_vertices_deduplicated", **tables),
        [
            (
                "7",
                "player",
                '{"player_name":"P7","number_of_games":2,"total_points":4,"teams":[1]}',
            ),
            (
                "8",
                "player",
                '{"player_name":"P8","number_of_games":1,"total_points":null,"teams":[null]}',
            ),
        ],
    )


def test_game_team_and_player_can_share_identifier(job):
    tables = {
        "games": [game(1, 1, points=(None, None), home_wins=None)],
        "game_details": [detail(1, 1, 1, 6)] * 2,
    }
    game_json = '{"pts_home":null,"pts_away":null,"winning_team":2}'
    assert_rows(job("game_vertices_load", **tables), [("1", "game", game_json)])
    assert_rows(
        job("plays_on_edges_load", **tables),
        [("1", "player", "1", "team", "plays_on", '{"num_games":1}')],
    )
    player_json = (
        '{"player_name":"P1","number_of_games":2,"total_points":12,"teams":[1]}'
    )
    assert_rows(
        job("edges_with_subject", **tables).select("edge_type", "subject_properties"),
        [("plays_in", player_json)],
    )


def test_graph_type_validation_requires_exact_match(job):
    vertices = [
        ("1", vertex_type, "{}") for vertex_type in ("team", "Team", "Team", None)
    ]
    df = job(
        "graph_type_violations",
        staged_vertices=vertices,
        staged_edges=[("1", "game", "2", "game ", "", "{}")],
    )
    expected = [
        ("vertex_type", "Team", 2),
        ("vertex_type", None, 1),
        ("object_type", "game ", 1),
        ("edge_type", "", 1),
    ]
    assert_rows(df.drop("table_name"), expected)


def test_ranks_teammates_and_counts_triangles_across_games(job):
    pairs = [(1, 2), (2, 3), (1, 3), (1, 3), (1, 4), (1, 5)]
    tables = {
        "game_details": [
            detail(game_id, 1, player)
            for game_id, pair in enumerate(pairs)
            for player in pair
        ]
    }
    assert_rows(
        job("top_teammates", **tables).filter("player_id = 1"),
        [(1, 1, 3, 2), (1, 2, 2, 1), (1, 3, 4, 1)],
    )
    expected_counts = [
        (1, 4, 1, 1 / 6),
        (2, 2, 1, 1.0),
        (3, 2, 1, 1.0),
        (4, 1, 0, 0.0),
        (5, 1, 0, 0.0),
    ]
    assert_rows(job("teammate_triangles", **tables), expected_counts)
