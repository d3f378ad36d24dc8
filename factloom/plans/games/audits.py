"""Data quality checks for the raw games and box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit

from factloom.operators.dedup import find_duplicate_keys
from factloom.operators.quality import first_matching_label, find_key_violations
from factloom.operators.skew import join_lookup
from factloom.plans.games.model import BOX_SCORE_KEY, dedup_non_null_keys
from factloom.sources import read_source


def game_details_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate box-score keys and the number of distinct row versions for each."""
    return find_duplicate_keys(
        read_source(spark, data_dir, "game_details"), BOX_SCORE_KEY
    )


def fact_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the candidate fact key (date, team, player): nulls and multiple games on one date."""
    box_score_keys = (
        read_source(spark, data_dir, "game_details").select(*BOX_SCORE_KEY).distinct()
    )
    game_dates = dedup_non_null_keys(
        read_source(spark, data_dir, "games"), ["game_id"], ["game_date_est"]
    )
    candidate_keys = join_lookup(box_score_keys, game_dates, ["game_id"]).selectExpr(
        "game_date_est AS dim_game_date",
        "team_id AS dim_team_id",
        "player_id AS dim_player_id",
    )
    return find_key_violations(candidate_keys, candidate_keys.columns)


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's score with its players' points and flag games missing from either source."""
    games = dedup_non_null_keys(
        read_source(spark, data_dir, "games"),
        ["game_id"],
        ["home_team_id", "visitor_team_id", "pts_home", "pts_away"],
    )
    team_points = (
        dedup_non_null_keys(
            read_source(spark, data_dir, "game_details"), BOX_SCORE_KEY, ["pts"]
        )
        .groupBy("game_id", "team_id")
        .agg(F.sum("pts").alias("points"))
    )
    box_score_totals = (
        join_lookup(team_points, games, ["game_id"], "left")
        .groupBy("game_id")
        .agg(
            expr("sum(points) FILTER (WHERE team_id = home_team_id) AS box_home"),
            expr("sum(points) FILTER (WHERE team_id = visitor_team_id) AS box_away"),
            lit(True).alias("has_details"),
        )
    )
    status = first_matching_label(
        {
            "no_game": isnull("has_game"),
            "no_details": isnull("has_details"),
            "unscored": expr("pts_home IS NULL OR pts_away IS NULL"),
            "match": expr("pts_home = box_home AND pts_away = box_away"),
        },
        default="mismatch",
    )
    return (
        games.withColumn("has_game", lit(True))
        .join(box_score_totals, "game_id", "full")
        .select(
            "game_id",
            "pts_home",
            "pts_away",
            "box_home",
            "box_away",
            status.alias("status"),
        )
    )
