"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from factloom.operators.graph.adjacency import membership_graph
from factloom.scratch import materialize_with_count


def with_hops(vertices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``hops``, the distance from the nearest source, to vertices with ``id`` and ``is_source`` columns.

    Runs a multi-source BFS one level at a time, with no depth limit. Unreachable vertices get null.
    The graph is undirected, so only the last two levels need to be checked for already visited vertices.
    """
    frontier = vertices.filter("is_source")
    levels = []
    with membership_graph(memberships) as graph:
        while True:
            level, size = materialize_with_count(
                frontier.select("id", lit(len(levels)).alias("hops")), "level"
            )
            if not size:
                break
            visited = level.union(levels[-1]) if levels else level
            frontier = graph.neighbourhood(level).join(visited, "id", "left_anti")
            levels.append(level)
    files = [path for level in levels for path in level.inputFiles()]
    return vertices.join(
        vertices.sparkSession.read.schema(level.schema).parquet(*files), "id", "left"
    )
