"""The box-score fact table and cleaned source views shared by the game jobs.

Deduplication keeps the row that sorts first for each key, so results do not depend on input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from factloom.functions.text import contains_text, parse_minutes
from factloom.operators.dedup import dedup_by_key
from factloom.operators.quality import any_null
from factloom.operators.skew import join_lookup
from factloom.sources import TableSpec, read_source, read_table
from factloom.sources.inputs import STATISTICS

BOX_SCORE_KEY = ("game_id", "team_id", "player_id")

# Maps each absence flag in the fact table to the comment code that sets it: did not play, did not dress,
# not with team.
ABSENCE_CODES = {
    "dim_did_not_played": "DNP",
    "dim_did_not_dressed": "DND",
    "dim_not_with_team": "NWT",
}

# Maps pass-through source columns to their names in the fact table.
_FACT_COLUMN_NAMES = {
    "game_date_est": "dim_game_date",
    **{
        name: f"dim_{name}"
        for name in (*BOX_SCORE_KEY, "season", "player_name", "start_position")
    },
    **{name: f"m_{name}" for name in STATISTICS},
}

# The key uses the game ID rather than the date, because a team can play twice in a day.
FACT_GAME_DETAILS = TableSpec(
    name="fact_game_details",
    schema=(
        "dim_game_id bigint, dim_game_date date, dim_season int, dim_team_id bigint, dim_player_id bigint, "
        "dim_player_name string, dim_start_position string, dim_is_playing_at_home boolean, "
        "dim_did_not_played boolean, dim_did_not_dressed boolean, dim_not_with_team boolean, "
        "m_minutes float, " + ", ".join(f"m_{name} int" for name in STATISTICS)
    ),
    key=("dim_game_id", "dim_team_id", "dim_player_id"),
    partition_by="dim_season",
)


def dedup_non_null_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any key column, then deduplicate by key. See ``dedup_by_key`` for ``columns``."""
    return dedup_by_key(df.filter(~any_null(keys)), keys, columns)


def build_game_headers(games: DataFrame) -> DataFrame:
    """Return one row per game with its date, season and teams, excluding games with a null date."""
    headers = dedup_non_null_keys(
        games,
        ["game_id"],
        ["game_date_est", "season", "home_team_id", "visitor_team_id"],
    )
    return headers.filter("game_date_est IS NOT NULL")


def build_box_scores(
    details: DataFrame, headers: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per game, team and player, inner-joined to the output of ``build_game_headers``.

    Both sides are deduplicated before the join to prevent fan-out. Pass ``columns`` to read only the
    columns you need from ``details``.
    """
    return join_lookup(
        dedup_non_null_keys(details, BOX_SCORE_KEY, columns), headers, ["game_id"]
    )


def read_box_scores(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the sources in ``data_dir`` and apply ``build_box_scores``."""
    headers = build_game_headers(read_source(spark, data_dir, "games"))
    return build_box_scores(
        read_source(spark, data_dir, "game_details"), headers, columns
    )


def to_facts(scores: DataFrame) -> DataFrame:
    """Map ``build_box_scores`` output to fact dimensions and measures, skipping those with no source column."""
    derived = {"dim_is_playing_at_home": expr("team_id = home_team_id")}
    if "comment_text" in scores.columns:
        derived |= {
            flag: contains_text("comment_text", code)
            for flag, code in ABSENCE_CODES.items()
        }
    if "min_played" in scores.columns:
        derived["m_minutes"] = parse_minutes("min_played").cast("float")
    renamed = (
        f"{name} AS {_FACT_COLUMN_NAMES[name]}"
        for name in scores.columns
        if name in _FACT_COLUMN_NAMES
    )
    return scores.withColumns(derived).selectExpr(*renamed, *derived)


def read_facts(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the fact table from ``tables_dir`` if given; otherwise derive it from the box-score ``columns``."""
    if tables_dir is not None:
        return read_table(spark, tables_dir, FACT_GAME_DETAILS)
    return to_facts(read_box_scores(spark, data_dir, columns))


def decided_games(games: DataFrame) -> DataFrame:
    """Return one row per game that has a winner and two distinct, non-null teams, adding ``home_won``."""
    return (
        dedup_non_null_keys(games, ["game_id"])
        .filter("home_team_id != visitor_team_id AND home_team_wins IN (0, 1)")
        .withColumn("home_won", expr("home_team_wins = 1"))
    )


def build_team_results(decided_games: DataFrame) -> DataFrame:
    """Explode ``decided_games`` output to one row per game and team, with ``won`` and the point ``margin``."""
    return decided_games.withColumn(
        "at_home", expr("explode(array(true, false))")
    ).selectExpr(
        "game_id",
        "season",
        "if(at_home, home_team_id, visitor_team_id) AS team_id",
        "at_home = home_won AS won",
        "if(at_home, 1, -1) * (bigint(pts_home) - pts_away) AS margin",
    )
