"""Test the ML models for holdout accuracy, data leakage and valid output on small datasets."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from factloom.plans.games.teams import game_winner_model
from factloom.plans.web.predictions import (
    host_traffic_forecast,
    user_activity_segments,
    user_churn_model,
)
from tests.comparison import connect, fetch_sql_rows
from tests.sample_data import event, jan

CUTOFF = jan(38)


@pytest.fixture(scope="module")
def log_until_cutoff(large_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("until-cutoff")
    events = connect(large_dir).sql(
        f"SELECT * FROM web_events WHERE event_time::DATE <= '{CUTOFF}'"
    )
    events.write_parquet(str(output_dir / "web_events.parquet"))
    return str(output_dir)


def days_by_user(data_dir):
    days = defaultdict(set)
    for row in fetch_sql_rows(data_dir, "user_daily_hits"):
        days[row["user_id"]].add((row["event_date"] - jan(0)).days)
    return days


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_churn_model_scores_monthly_active_users(run, data_dir):
    monthly_active = {
        user: days
        for user, days in days_by_user(data_dir).items()
        if days & set(range(8, 39))
    }
    expected = {
        user: days.isdisjoint(range(39, 46)) for user, days in monthly_active.items()
    }
    rows = run(user_churn_model, data_dir).collect()
    assert {row.user_id: row.churned for row in rows} == expected
    assert all(0 <= row.churn_probability <= 1 for row in rows)


def test_churn_model_beats_recency_baseline_without_leakage(
    run, large_dir, log_until_cutoff
):
    users, probabilities, churned = map(
        np.array, zip(*run(user_churn_model, large_dir).collect(), strict=True)
    )
    days = days_by_user(large_dir)
    days_inactive = [38 - max(day for day in days[user] if day <= 38) for user in users]
    assert area_under_curve(probabilities, churned) > area_under_curve(
        days_inactive, churned
    )
    assert np.mean((probabilities - churned) ** 2) < np.var(churned)
    cutoff_predictions = (
        run(user_churn_model, log_until_cutoff).drop("churned").collect()
    )
    assert dict(cutoff_predictions) == pytest.approx(
        dict(zip(users, probabilities, strict=True)), abs=1e-9
    )


def assert_valid_segments(run, data_dir):
    """Assert the clustering invariants and return the activity vectors and their within-cluster sum of squares."""
    user_vectors = {
        user: [day in days for day in range(1, 32)]
        for user, days in days_by_user(data_dir).items()
    }
    rows = run(user_activity_segments, data_dir).collect()
    assert sorted(row.user_id for row in rows) == sorted(
        user for user, days in user_vectors.items() if any(days)
    )
    vectors = np.array(
        [user_vectors[row.user_id] for row in rows], dtype=float
    ).reshape(len(rows), 31)
    segment_ids, assignments = np.unique(
        [row.segment for row in rows], return_inverse=True
    )
    assert set(segment_ids) <= set(range(5))
    assert len(segment_ids) == min(5, len(np.unique(vectors, axis=0)))
    assert [row.active_days for row in rows] == vectors.sum(axis=1).tolist()
    if rows:
        centroids = np.array(
            [
                vectors[assignments == index].mean(axis=0)
                for index in range(len(segment_ids))
            ]
        )
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(rows)), assignments]
        assert [row.squared_distance for row in rows] == pytest.approx(
            assigned_distances.tolist(), abs=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    return vectors, sum(row.squared_distance for row in rows)


def test_segments_satisfy_invariants(run, data_dir):
    assert_valid_segments(run, data_dir)


def test_segments_have_lower_inertia_than_active_day_buckets(run, large_dir):
    vectors, inertia = assert_valid_segments(run, large_dir)
    buckets = np.minimum((vectors.sum(axis=1) - 1) // 6, 4)
    assert inertia < sum(
        vectors[buckets == b].var(axis=0).sum() * (buckets == b).sum()
        for b in set(buckets)
    )


def test_five_distinct_vectors_in_one_bucket_yield_five_segments(run, sources):
    assert_valid_segments(
        run, sources(web_events=[event(user, 1 + user % 5) for user in range(12)])
    )


def test_forecast_covers_hosts_with_history(run, data_dir):
    hits = {
        (row["host"], row["event_date"]): row["site_hits"]
        for row in fetch_sql_rows(data_dir, "host_daily_traffic")
    }
    hosts = {host for host, day in hits if jan(1) <= day <= CUTOFF}
    rows = run(host_traffic_forecast, data_dir).collect()
    assert {row[:2]: row.actual_hits for row in rows} == {
        (host, jan(day)): hits.get((host, jan(day)), 0)
        for host in hosts
        for day in range(39, 46)
    }
    assert all(0 <= row.predicted_hits < float("inf") for row in rows)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    run, large_dir, log_until_cutoff
):
    hits = {
        (row["host"], row["event_date"]): row["site_hits"]
        for row in fetch_sql_rows(large_dir, "host_daily_traffic")
    }
    rows = run(host_traffic_forecast, large_dir).collect()
    baseline_error = sum(
        abs(actual - hits.get((host, day - timedelta(7)), 0))
        for host, day, _, actual in rows
    )
    assert (
        sum(abs(actual - predicted) for _, _, predicted, actual in rows)
        < 0.9 * baseline_error
    )
    cutoff_predictions = {
        row[:2]: row.predicted_hits
        for row in run(host_traffic_forecast, log_until_cutoff).collect()
    }
    assert cutoff_predictions == pytest.approx(
        {row[:2]: row.predicted_hits for row in rows}, rel=1e-9
    )


def test_winner_model_scores_latest_season(run, data_dir):
    games = [
        game
        for game in fetch_sql_rows(data_dir, "decided_games")
        if game["season"] is not None
    ]
    latest_season = max((game["season"] for game in games), default=None)
    rows = run(game_winner_model, data_dir).collect()
    assert {row.game_id: row.home_won for row in rows} == {
        game["game_id"]: game["home_team_wins"] == 1
        for game in games
        if game["season"] == latest_season
    }
    assert all(0 <= row.home_win_probability <= 1 for row in rows)


def test_winner_model_beats_home_advantage_baseline_without_leakage(
    run, large_dir, tmp_path
):
    games, probabilities, home_won = map(
        np.array, zip(*run(game_winner_model, large_dir).collect(), strict=True)
    )
    training_games = [
        game
        for game in fetch_sql_rows(large_dir, "decided_games")
        if (game["season"] or 2019) < 2019
    ]
    home_win_rate = np.mean([game["home_team_wins"] for game in training_games])
    assert np.mean((probabilities - home_won) ** 2) < 0.97 * np.mean(
        (home_win_rate - home_won) ** 2
    )

    connect(large_dir).sql("""SELECT * REPLACE (
            if(season = 2019, 1 - home_team_wins, home_team_wins) AS home_team_wins,
            if(season = 2019, 2 * pts_home, pts_home) AS pts_home
        ) FROM games""").write_parquet(str(tmp_path / "games.parquet"))
    perturbed_predictions = (
        run(game_winner_model, str(tmp_path)).drop("home_won").collect()
    )
    assert dict(perturbed_predictions) == pytest.approx(
        dict(zip(games, probabilities, strict=True)), abs=1e-9
    )
