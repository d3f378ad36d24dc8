"""Team standings, ratings and win predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    struct,
    zeroifnull,
)

from factloom.operators.graph.linear import colley_ratings
from factloom.operators.learning import fit_logistic
from factloom.operators.ranking import rank_descending
from factloom.operators.skew import join_lookup
from factloom.plans.games.model import (
    decided_games,
    dedup_non_null_keys,
    build_team_results,
)
from factloom.scratch import materialize, materialize_with_metrics
from factloom.sources import read_source

# Team form parameters: the exponential decay per season, and the number of neutral games in the smoothing prior.
_SEASON_DECAY = 0.5
_PRIOR_GAMES = 8


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record per season, ranked by win rate; ties share a rank."""
    season_records = (
        build_team_results(decided_games(read_source(spark, data_dir, "games")))
        .filter("season IS NOT NULL")
        .groupBy("season", "team_id")
        .agg(
            count_if("won").alias("wins"),
            expr("count_if(NOT won)").alias("losses"),
            zeroifnull(F.sum("margin")).alias("point_margin"),
        )
        .withColumn("win_rate", expr("wins / (wins + losses)"))
    )
    nicknames = dedup_non_null_keys(
        read_source(spark, data_dir, "teams"), ["team_id"], ["nickname"]
    )
    return (
        rank_descending(season_records, ["season"], "win_rate", "season_rank")
        .join(nicknames, "team_id", "left")
        .select(
            "season",
            "team_id",
            "nickname",
            "wins",
            "losses",
            "win_rate",
            "point_margin",
            "season_rank",
        )
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings (win rates adjusted for strength of schedule) for teams across all seasons."""
    results = build_team_results(decided_games(read_source(spark, data_dir, "games")))
    outcomes = materialize(
        results.selectExpr("team_id AS id", "game_id AS group", "won"), "game-sides"
    )
    return colley_ratings(outcomes).withColumnRenamed("id", "team_id")


def _compute_preseason_form(games: DataFrame) -> DataFrame:
    """Compute ``form`` per team and season: decay-weighted margin and net wins per game over prior seasons."""
    history_window = (
        Window.partitionBy("team_id")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_decayed_sum_sql(metric: str) -> str:
        weight = f"pow({_SEASON_DECAY}, season - past.season - 1)"
        return f"aggregate(history, 0D, (sum, past) -> sum + past.{metric} * {weight})"

    def build_per_game_sql(metric: str) -> str:
        return f"{build_decayed_sum_sql(metric)} / ({build_decayed_sum_sql('games')} + {_PRIOR_GAMES}) AS {metric}"

    return (
        build_team_results(games)
        .groupBy("team_id", "season")
        .agg(
            count("*").alias("games"),
            zeroifnull(F.sum("margin")).alias("margin"),
            expr("sum(if(won, 1, -1))").alias("net_wins"),
        )
        .withColumn(
            "history",
            collect_list(struct("season", "games", "margin", "net_wins")).over(
                history_window
            ),
        )
        .selectExpr(
            "team_id",
            "season",
            f"struct({build_per_game_sql('margin')}, {build_per_game_sql('net_wins')}) AS form",
        )
    )


def game_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home win probability for each game in the latest season, training on earlier seasons.

    Fits a logistic regression on the difference in team form. Form uses only prior seasons, so results from
    the latest season cannot leak into predictions. Teams with no history default to average form.
    """
    games = decided_games(read_source(spark, data_dir, "games")).filter(
        "season IS NOT NULL"
    )
    form = _compute_preseason_form(games)
    for side in ("home", "visitor"):
        games = join_lookup(
            games,
            form.toDF(f"{side}_team_id", "season", side),
            [f"{side}_team_id", "season"],
        )
    features = ["margin", "net_wins"]
    examples, metrics = materialize_with_metrics(
        games.selectExpr(
            "game_id",
            "season",
            "home_won",
            *(f"home.{f} - visitor.{f} AS {f}" for f in features),
        ),
        "game-examples",
        latest=F.max("season"),
    )
    probability = fit_logistic(
        examples.filter(col("season") < metrics["latest"]), features, "home_won"
    )
    return examples.filter(col("season") == metrics["latest"]).select(
        "game_id", probability.alias("home_win_probability"), "home_won"
    )
