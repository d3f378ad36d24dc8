"""Full and incremental loads of the box-score fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull

from factloom.operators.dedup import dedup_exact
from factloom.operators.quality import any_null
from factloom.operators.skew import join_lookup
from factloom.plans.games.model import (
    BOX_SCORE_KEY,
    FACT_GAME_DETAILS,
    to_facts,
    build_box_scores,
    build_game_headers,
    read_box_scores,
    read_facts,
)
from factloom.sources import Warehouse, read_source


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw box scores. Rows that differ in any column are kept."""
    return dedup_exact(read_source(spark, data_dir, "game_details"))


def game_details_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full box-score row per game, team and player, enriched with the game's date, season and teams."""
    return read_box_scores(spark, data_dir)


def fact_game_details_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``fact_game_details`` from the raw box scores and games, and return its rows."""
    table = Warehouse(spark, output_dir).table(FACT_GAME_DETAILS)
    table.replace(read_facts(spark, data_dir))
    return table.read()


def get_latest_season(details: DataFrame, headers: DataFrame) -> int | None:
    """Return the latest season with at least one fact row, reading only the key columns of ``details``."""
    game_ids = details.filter(~any_null(BOX_SCORE_KEY)).select("game_id").distinct()
    return headers.join(game_ids, "game_id").agg(F.max("season")).first()[0]


def build_season_facts(
    details: DataFrame, headers: DataFrame, season: int
) -> DataFrame:
    """Build the fact rows for one season, filtering out other seasons before any sorting."""
    season_games = headers.filter(col("season") == season)
    return to_facts(
        build_box_scores(
            join_lookup(details, season_games, ["game_id"], "left_semi"), season_games
        )
    )


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Load one season (the latest by default) into ``fact_game_details`` and return the table's totals by season.

    A new table is first backfilled with the other seasons. Reloading a season is idempotent. The load is
    rejected if any of its keys already exists in another season's partition.
    """
    table = Warehouse(spark, output_dir).table(FACT_GAME_DETAILS)
    details = read_source(spark, data_dir, "game_details")
    headers = build_game_headers(read_source(spark, data_dir, "games"))
    if season is None:
        season = get_latest_season(details, headers)
    if not table.exists:
        backfill_games = headers.filter(isnull("season") | (col("season") != season))
        table.replace(to_facts(build_box_scores(details, backfill_games)))
    if season is not None:
        table.replace_partitions(build_season_facts(details, headers, season), [season])
    return (
        table.read()
        .groupBy("dim_season")
        .agg(
            count("*").alias("num_rows"),
            count_distinct("dim_game_id").alias("num_games"),
            count_distinct("dim_player_id").alias("num_players"),
            F.sum("m_pts").alias("total_points"),
        )
    )
