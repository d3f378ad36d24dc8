"""Reference SQL that defines each job's expected output for its default arguments.

Each job package has a ``sql`` directory with one file per job, written in DuckDB's dialect against views named
after the sources. The queries favor clarity over speed; the tests compare job output against them.
A ``$name`` placeholder expands to the query with that name, as a subquery.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query exists. Estimates and trained models have none."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named query and recursively expand its subquery placeholders."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {key: f"(\n{load_sql(key)})" for key in template.get_identifiers()}
    )
