"""Compare the iterative graph jobs with brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest

from factloom.plans.games.teams import team_strength_ratings
from factloom.plans.web.audiences import user_identity_clusters
from tests import brute_force
from tests.comparison import assert_rows, connect, fetch_sql_rows


def rosters(data_dir):
    return [
        (row["player_id"], row["game_id"])
        for row in fetch_sql_rows(data_dir, "appearances")
    ]


def teammate_links(data_dir):
    rows = fetch_sql_rows(data_dir, "appearances")
    group_keys = [
        (
            None
            if row["team_abbreviation"] is None
            else (row["game_id"], row["team_abbreviation"])
        )
        for row in rows
    ]
    return brute_force.build_adjacency(
        [(row["player_id"], key) for row, key in zip(rows, group_keys, strict=True)]
    )


def test_team_strength_ratings(run, data_dir):
    results = [
        (game[team_column], game["game_id"], game["home_team_wins"] == winning_value)
        for game in fetch_sql_rows(data_dir, "decided_games")
        for team_column, winning_value in (("home_team_id", 1), ("visitor_team_id", 0))
    ]
    counts = Counter((team, won) for team, _, won in results)
    rows = run(team_strength_ratings, data_dir).collect()
    assert {row.team_id: row.rating for row in rows} == pytest.approx(
        brute_force.colley(results), abs=1e-9
    )
    assert all(
        (row.wins, row.losses)
        == (counts[row.team_id, True], counts[row.team_id, False])
        for row in rows
    )


def test_user_identity_clusters(run, data_dir):
    user_devices = (
        connect(data_dir)
        .sql("SELECT DISTINCT user_id, device_id FROM web_events WHERE user_id NOTNULL")
        .fetchall()
    )
    expected = []
    for users in brute_force.components(brute_force.build_adjacency(user_devices)):
        devices = {device for user, device in user_devices if user in users} - {None}
        expected += [(user, min(users), len(users), len(devices)) for user in users]
    assert_rows(run(user_identity_clusters, data_dir), expected)
