"""Source schemas and readers. Each source is a file or directory at ``<data_dir>/<name>.parquet``.

Raw sources have no key constraints: all columns are nullable and rows may be duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factloom.files import Folder

# The counting statistics of a box score, in column order.
STATISTICS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "turnovers",
    "pf",
    "pts",
    "plus_minus",
)

SOURCE_SCHEMAS = {
    "web_events": (
        "user_id decimal(20,0), device_id bigint, host string, url string, referrer string, "
        "event_time timestamp_ntz, received_at timestamp_ntz"
    ),
    "devices": "device_id bigint, browser_type string, os_type string, device_type string",
    "games": (
        "game_id bigint, game_date_est date, season int, home_team_id bigint, visitor_team_id bigint, "
        "team_id_home bigint, team_id_away bigint, pts_home int, pts_away int, home_team_wins int"
    ),
    "game_details": (
        "game_id bigint, team_id bigint, team_abbreviation string, player_id bigint, player_name string, "
        "start_position string, comment_text string, min_played string, "
        + ", ".join(f"{name} int" for name in STATISTICS)
    ),
    "teams": (
        "team_id bigint, abbreviation string, nickname string, city string, arena string, yearfounded int"
    ),
    "event_imports": (
        "line_id bigint, user_id string, device_id string, host string, url string, event_time string"
    ),
    "stored_user_snapshots": "user_id string, dates_active array<date>, snapshot_date date",
    "stored_metric_arrays": (
        "user_id decimal(20,0), month_start date, metric_name string, metric_array array<float>"
    ),
    "stored_device_activity": "user_id decimal(20,0), activity string",
    "staged_vertices": "vertex_identifier string, vertex_type string, properties_json string",
    "staged_edges": (
        "subject_identifier string, subject_type string, object_identifier string, object_type string, "
        "edge_type string, properties_json string"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a declared source column is missing or has the wrong type."""


def _source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def list_sources(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the sources present in ``data_dir``."""
    folder = Folder(spark, data_dir)
    return [name for name in SOURCE_SCHEMAS if folder.exists(f"{name}.parquet")]


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(_source_path(data_dir, name))


def check_source(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. Spark would read a missing column as nulls."""
    actual_types = dict(spark.read.parquet(_source_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SOURCE_SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"source {name}: {'; '.join(mismatches)}")
