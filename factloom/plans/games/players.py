"""Player reports on the fact table, which is read from ``tables_dir`` if given or derived from the sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, try_divide

from factloom.operators.cumulative import cumulate_periods
from factloom.operators.ranking import top_k_overall
from factloom.operators.runs import value_runs
from factloom.plans.games.model import ABSENCE_CODES, BOX_SCORE_KEY, read_facts
from factloom.scratch import materialize


def player_absence_report(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    by: str = "player_name",
) -> DataFrame:
    """Return missed games and total points per player, sorted by share of games missed in descending order.

    Grouping by name merges players with the same name. Set ``by`` to group by any other dimension, such as
    ``player_id`` or ``season``.
    """
    return (
        read_facts(spark, data_dir, tables_dir)
        .groupBy(col(f"dim_{by}").alias(by))
        .agg(
            count("*").alias("num_games"),
            count_if("dim_did_not_played").alias("num_games_missed"),
            F.sum("m_pts").alias("total_points"),
        )
        .withColumn("pct_games_missed", try_divide("num_games_missed", "num_games"))
        .orderBy(desc("pct_games_missed"), by)
    )


def player_season_splits(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Aggregate scoring by player, season and venue (home, away or unknown), with a rollup across all venues."""
    venue_sql = "CASE dim_is_playing_at_home WHEN true THEN 'home' WHEN false THEN 'away' ELSE 'unknown' END"
    return (
        read_facts(spark, data_dir, tables_dir)
        .withColumn("venue", expr(f"explode(array({venue_sql}, 'all'))"))
        .groupBy(
            expr("dim_player_id AS player_id"), expr("dim_season AS season"), "venue"
        )
        .agg(
            count("*").alias("num_games"),
            count("m_pts").alias("games_played"),
            F.sum("m_pts").alias("total_points"),
            try_divide(F.sum("m_pts"), count("m_pts")).alias("points_per_game"),
            try_divide(F.sum("m_fgm"), F.sum("m_fga")).alias("field_goal_rate"),
        )
    )


def player_seasons_cumulated(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build a cumulative snapshot per player and season with an array of season totals to date, latest first."""
    totals = (
        read_facts(spark, data_dir, tables_dir)
        .filter("dim_season IS NOT NULL")
        .groupBy(expr("dim_player_id AS player_id"), expr("dim_season AS season"))
        .agg(count("*").alias("num_games"), F.sum("m_pts").alias("total_points"))
    )
    return cumulate_periods(
        materialize(totals, "season-totals"), ["player_id"], "season", "seasons"
    ).selectExpr(
        "player_id",
        "season AS snapshot_season",
        "seasons",
        "season - seasons[0].season AS seasons_idle",
    )


def _career_runs(facts: DataFrame, value_col: str) -> DataFrame:
    return value_runs(
        facts,
        ["dim_player_id"],
        value_col,
        day="dim_game_date",
        then_by=["dim_game_id", "dim_team_id"],
    )


def player_absence_spells(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Return each player's runs of consecutive missed games, flagging those that are ongoing."""
    facts = read_facts(spark, data_dir, tables_dir, ["comment_text"]).withColumn(
        "absent", greatest(*ABSENCE_CODES)
    )
    # Runs of missed and played games alternate, so every second run is an absence.
    return (
        _career_runs(facts, "absent")
        .filter("absent")
        .selectExpr(
            "dim_player_id AS player_id",
            "int((run_number + 1) div 2) AS spell_number",
            "first_date",
            "last_date",
            "num_rows AS num_games",
            "next_date IS NULL AS is_open",
        )
    )


def player_team_stints(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build each player's team history as an SCD Type 2 dimension; ``valid_to`` is null for the current stint."""
    return _career_runs(
        read_facts(spark, data_dir, tables_dir, []), "dim_team_id"
    ).selectExpr(
        "dim_player_id AS player_id",
        "run_number AS stint_number",
        "dim_team_id AS team_id",
        "first_date AS valid_from",
        "next_date AS valid_to",
        "num_rows AS num_games",
    )


def top_scoring_performances(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None, places: int = 100
) -> DataFrame:
    """Return the highest single-game scores, breaking ties by earliest game date."""
    dimensions = (
        f"dim_{name} AS {name}"
        for name in ("game_id", "game_date", "team_id", "player_id", "player_name")
    )
    scores = (
        read_facts(spark, data_dir, tables_dir)
        .selectExpr(*dimensions, "m_pts AS pts")
        .filter("pts IS NOT NULL")
    )
    return top_k_overall(
        scores, [desc("pts"), "game_date", *BOX_SCORE_KEY], places, "place"
    )
