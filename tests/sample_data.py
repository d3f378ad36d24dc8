"""Small source datasets covering edge cases. All data, including the malformed text, is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom.sources.inputs import SOURCE_SCHEMAS, STATISTICS

# Two user IDs that exceed 64 bits and differ only in the last digit.
LARGE_USER_ID = 99_999_999_999_999_999_998
MAX_USER_ID = LARGE_USER_ID + 1


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def write_sources(data_dir: Path, rows_by_source: dict[str, list[tuple]]) -> str:
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_source.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def jan(day: int) -> date:
    """Return the given day of January 2023, rolling over so that 0 is December 31 and 32 is February 1."""
    return date(2022, 12, 31) + timedelta(days=day)


def event(user, event_time, device=10, host="a", url="/", received=None) -> tuple:
    """Build a web_events row. Times are ISO strings or ``jan`` day numbers; ``received`` defaults to ``event_time``."""

    def to_timestamp(value):
        return value and datetime.fromisoformat(
            value if isinstance(value, str) else f"{jan(value)} 12:00"
        )

    user_id = None if user is None else Decimal(user)
    return (
        user_id,
        device,
        host,
        url,
        None,
        to_timestamp(event_time),
        to_timestamp(received or event_time),
    )


def game(
    game_id, day, season=2022, home=1, away=2, points=(99, 90), home_wins=1
) -> tuple:
    return game_id, day and jan(day), season, home, away, home, away, *points, home_wins


def detail(
    game_id,
    team,
    player,
    pts=None,
    name="",
    abbreviation="",
    comment=None,
    minutes=None,
    **stats,
) -> tuple:
    """Build a game_details row. By default, the name and abbreviation are derived from the player and team IDs."""
    name = f"P{player}" if name == "" else name
    abbreviation = f"T{team}" if abbreviation == "" else abbreviation
    stat_values = ({**stats, "pts": pts}.get(statistic) for statistic in STATISTICS)
    return (
        game_id,
        team,
        abbreviation,
        player,
        name,
        None,
        comment,
        minutes,
        *stat_values,
    )


EDGE_CASE_SOURCES = {
    "web_events": [
        event(1, "2023-01-01 00:00"),
        event(1, "2023-01-01 00:00"),
        event(1, "2023-01-01 00:00", received="2023-01-04 08:00"),
        event(1, "2023-01-01 00:00", url="/other"),
        event(1, "2023-01-01 00:30", host="A"),
        event(1, "2023-01-01 01:00:00.000001", host=None),
        event(1, "2023-01-01 23:59:59.999999", received="2023-01-02 00:00"),
        event(1, "2023-01-02 00:10", device=11, received="2023-01-03 23:59:59.999999"),
        event(1, "2023-01-02 00:20", device=11, received="2023-01-04 00:00"),
        *(
            event(1, day, host=host)
            for day in (24, 25, 31, 32)
            for host in ("a", "", "é", "𝒜")
        ),
        *(
            event(user, 7, device=12, host=host)
            for user in (LARGE_USER_ID, MAX_USER_ID)
            for host in ("a", "", "é", "𝒜")
        ),
        event(LARGE_USER_ID, 8, device=None, host="a "),
        event(LARGE_USER_ID, 45, device=99, url=None),
        event(LARGE_USER_ID, 45, device=99, url=None, received=46),
        event(2, "2022-12-01 12:00", received=1),
        event(2, "2022-12-02 12:00", device=13, received=1),
        event(2, "2022-12-25 12:00", device=14, received=1),
        event(3, "1970-01-01 00:00", device=13, received=20),
        event(3, "1969-12-31 23:45", device=13, received=20),
        event(3, "2023-03-12 01:50", device=15, received=40),
        event(3, "2023-03-12 02:15", device=15, received=40),
        event(3, "2023-03-12 03:10", device=15, received=40),
        event(4, None, device=16, received=3),
        event(4, None, device=16, received=5),
        event(5, 33, device=None, host="b"),
        event(None, 3),
        event(None, None, device=None, host=None, url=None, received=3),
    ],
    "devices": [
        (10, "Chrome", "os", "pc"),
        (10, "Chrome", "os", "pc"),
        (11, 'Fire "fox" \\ ø 🐦/\n', None, None),
        (11, "chrome", None, None),
        (12, "Chrome", "one", "pc"),
        (12, "Chrome", "two", "pc"),
        (13, None, None, None),
        (14, "", "os", "tv"),
        (15, "Chrome", "os", "pc"),
        (15, None, "os", "pc"),
        (50, "Unused", "os", "pc"),
        (None, "Chrome", "os", "pc"),
    ],
    "games": [
        game(100, 1),
        game(100, 1),
        game(100, 2, points=(1, 2), home_wins=0),
        game(101, 1, home=2, away=1, points=(None, None), home_wins=None),
        game(102, 60, points=(7, 3)),
        game(103, 400, season=2024, home=3, away=1, points=(1, 9), home_wins=0),
        game(104, 61, season=None, home=None),
        game(105, None),
        game(106, 62, home=4, away=4),
        game(107, 63, season=None, home=5, away=6, points=(None, 3)),
        game(7, 64, home=2, away=3, home_wins=2),
        game(None, 5),
    ],
    "game_details": [
        detail(100, 1, 7, 20, minutes="30:30", fgm=8, fga=10),
        detail(100, 1, 7, 20, minutes="30:30", fgm=8, fga=10),
        detail(100, 1, 7, 99, minutes="30:30", fgm=None),
        detail(100, 2, 7, 4, minutes="1:2:3"),
        detail(100, 1, 8, comment="DNP - rest, DND"),
        detail(100, 2, 9, 5, minutes=" 12.000000:15 ", fgm=0, fga=0),
        detail(100, 2, 10, 0, name="P9", minutes="9:60"),
        detail(101, 1, 7, comment="NWT - travel"),
        detail(101, 1, 8, 4, minutes="7", comment="dnp"),
        detail(101, 2, 9, comment="DND - injury", abbreviation=None),
        detail(101, 2, 10, 100, name="p9 ", abbreviation=None, minutes="7\n"),
        detail(102, 1, 7, comment="DNP"),
        detail(102, 1, 1, 7, name=None, abbreviation="t1", minutes="--:--"),
        detail(102, 2, 8, 3, minutes="5:"),
        detail(103, 3, 7, 20, minutes=""),
        detail(103, 3, 11, 20, name='É "Q" \\'),
        detail(104, 1, 7, 2),
        detail(105, 1, 12, 2),
        detail(105, 1, 11, 2),
        detail(999, 9, 13, 2),
        detail(999, 9, 14, 2),
        detail(100, None, 15, 1, abbreviation="T2"),
        detail(100, 1, None, 1),
        detail(None, 1, 16, 1),
    ],
    "teams": [
        (1, "T1", "Ones", "Here", None, 1990),
        (1, "T1", "Ones", "Here", "Zed Hall", None),
        (2, "T2", 'The "Twos"', "Thére", "Hall", 2001),
        (2, "T2", 'The "Twos"', "Thére", "Hall", 2001),
        (7, None, None, None, None, None),
        (None, "T0", "Nobody", "Nowhere", "None", 1),
    ],
    "event_imports": [
        (1, " 7 ", "010", " a ", "/", "2023-01-01 08:00:00"),
        (2, " 7 ", "010", " a ", "/", "2023-01-01 08:00:00"),
        (
            3,
            str(MAX_USER_ID),
            "9223372036854775807",
            None,
            None,
            "2024-02-29T23:59:59.999999 ",
        ),
        (4, "", None, "", "", "  "),
        (5, "1" * 21, "9223372036854775808", "a", "/", "2023-02-29 00:00:00"),
        (6, "1.2E+3", "-1", "a", "/", "2023-01-01 24:00:00"),
        (7, "٤٠٧", "1", "a", "/", "2023-03-12 02:30:00.5"),
        (8, "7\n", "\t1", "a", "/", "2023-01-01 08:00:00Z"),
        (9, "1", "1", "a", "/", "2023-01-01 08:00:00.1234567"),
        (10, "guest", "1", "a", "/", "2023-01-01"),
    ],
    "stored_user_snapshots": [
        ("1", [jan(-2)], jan(-2)),
        ("1", [jan(-1), jan(-2)], jan(-1)),
        ("1", [jan(0), jan(-30), jan(-31)], jan(0)),
        ("01", [jan(-5), jan(-1), None, jan(-1), jan(3)], jan(-1)),
        ("01", [jan(-1), jan(-5)], jan(0)),
        ("2", [jan(-3)], jan(-3)),
        ("2", None, jan(0)),
        ("5", [jan(-1)], jan(-1)),
        ("5", None, jan(0)),
        ("6", [], jan(0)),
        (str(LARGE_USER_ID), [None], jan(-1)),
    ],
    "stored_metric_arrays": [
        (Decimal(1), date(2022, 12, 1), "site_hits", [1.0] * 62),
        (Decimal(2), date(2022, 12, 1), "site_hits", [2.0**24, None, 0.0, 0.5]),
        (Decimal(6), date(2022, 12, 1), "site_hits", None),
        (Decimal(1), date(2022, 11, 1), "site_hits", [3.0] * 30),
        (Decimal(1), date(2022, 11, 1), "Site_Hits", []),
        (Decimal(1), date(2020, 2, 1), "", [None, 1.0]),
        (Decimal(1), date(2023, 1, 1), "site_hits", [9.0]),
    ],
    "stored_device_activity": [
        (
            Decimal(1),
            '{ "Chrome" : ["2022-12-02", "2022-12-01", "2022-12-02", "2023-01-01"], "\\u00f8": [] }',
        ),
        (Decimal(2), None),
        (Decimal(3), '{"A":["2022-12-01"],"B":["2022-02-30"]}'),
        (Decimal(20), '{"A":5,"B":["2022-12-05"],"A":["2022-12-01"]}'),
        (Decimal(21), '{"A":["2022-12-01"],"A":null}'),
        (Decimal(22), '{"A":"[\\"2022-12-01\\"]"}'),
        (Decimal(23), '{"A":["2022-12-1"]}'),
        (Decimal(24), '{"A":[null]}'),
        (Decimal(25), '{"A":["2022-12-01"]} junk'),
        (Decimal(26), "{}"),
        (Decimal(27), "[]"),
        (Decimal(28), ""),
        (
            Decimal(30),
            '{"A":{"x":1,"x":2},"A":["2022-01-01"],"\\\\":[],"":["2022-01-02"]}',
        ),
        (Decimal(29), '{"\\ud83d\\udc26":["2022-12-01"]}'),
    ],
    "staged_vertices": [
        ("7", "player", '{"fixed": true}'),
        ("7", "player", '{"fixed": true}'),
        ("7", "player", '{"cut off": '),
        ("7", "team", None),
        ("07", "game", " {} "),
        ("8", "player", "{}"),
        ("8", "player", None),
        ("9", "Player", "{}"),
        ("9", None, "{}"),
        ("9", "player", "[{}]"),
        ("10", "player", "{} {}"),
        (None, "game", "{}"),
    ],
    "staged_edges": [
        ("7", "player", "100", "game", "plays_in", '{"a": {"b": 1, "b": 2}}'),
        ("7", "player", "100", "game", "plays_in", '{"a": {"b": 1, "b": 2}}'),
        ("7", "player", "7", "team", "plays_on", None),
        ("8", "player", "7", "player", "shares_team", "{}"),
        ("8", "player", "7", "player", "shares_team", "{'single': 1}"),
        ("100", "player", "404", "player", "plays_against", "{}"),
        ("9", "player", "007", "player", "plays_against", "{}"),
        ("9", "player ", "7", "coach", "plays_against", "null"),
        ("9", "player", "8", "player", "", "{}"),
        ("9", "player", "1", "team", "plays_on", ""),
        ("9", None, None, "player", "PLAYS_IN", "{}"),
    ],
}
