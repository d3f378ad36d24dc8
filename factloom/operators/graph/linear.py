"""Vertex scores that solve a sparse linear system: PageRank and Colley ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from factloom.operators.graph.blocks import blocked_graph
from factloom.operators.skew import with_group_totals
from factloom.scratch import materialize, materialize_with_metrics, release

TOLERANCE = 1e-10
MAX_ITERATIONS = 1_000


def pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE
) -> DataFrame:
    """The PageRank ``score``, averaging 1, of each ``id`` with a link; a link weighs its shared groups.

    On an undirected graph, score / strength solves a symmetric system, which takes a fraction of the
    iterations of the power method. Every score has a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not at {damping}")
    constant = (1 - damping) / damping
    system = (
        with_group_totals(
            memberships.filter("group IS NOT NULL"), ["group"], size=count("*")
        )
        .groupBy("id")
        .agg(expr("sum(size - 1) AS strength"), count("*").alias("num_groups"))
        .selectExpr(
            "id",
            "strength",
            f"strength / {damping}D + num_groups AS own_weight",
            f"{constant}D AS constant",
        )
        .filter("strength > 0")
    )
    return solve_linear_system(system, memberships, tolerance * constant).selectExpr(
        "id", "x * strength AS score"
    )


def colley_ratings(results: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Rate competitors from memberships with a flag ``won``, each group being a game between two.

    The ``rating`` is a smoothed win rate that credits strong opposition (Colley, 2002). It is within
    ``tolerance`` of the solution of
    ``(2 + wins + losses) * rating = 1 + (wins - losses) / 2 + the sum of the opponents' ratings``.
    """
    system = (
        results.groupBy("id")
        .agg(count_if("won").alias("wins"), expr("count_if(NOT won) AS losses"))
        .selectExpr(
            "*",
            "2D + 2 * (wins + losses) AS own_weight",
            "1 + (wins - losses) / 2 AS constant",
        )
    )
    return solve_linear_system(system, results, 2 * tolerance).selectExpr(
        "id", "wins", "losses", "x AS rating"
    )


def solve_linear_system(
    system: DataFrame, memberships: DataFrame, max_residual: float
) -> DataFrame:
    """Add the ``x`` for which ``own_weight * x - group sums of x = constant`` holds for every ``id``.

    The group sums run over all members of all the vertex's groups, so they hold the vertex itself once
    per group and ``own_weight`` must make up for that. The system must be positive definite.

    The method is conjugate gradients in the form of Chronopoulos and Gear (1989). Both inner products are
    taken while the state is written, so an iteration is a single action. It shuffles a few rows per vertex.
    """
    previous = materialize(system, "system")
    state = previous.selectExpr(
        "*", "0D AS x", "constant AS residual", "0D AS heading", "0D AS effect"
    )
    previous_norm = step = None
    with blocked_graph(memberships) as graph:
        for _ in range(MAX_ITERATIONS):
            scaled = state.withColumn("scaled", expr("residual / own_weight"))
            sums = graph.group_sums(scaled.selectExpr("id", "scaled AS sums"))
            stored, totals = materialize_with_metrics(
                scaled.join(sums, "id").selectExpr(
                    "* EXCEPT (sums)", "own_weight * scaled - sums AS product"
                ),
                "solver",
                norm=expr("sum(residual * scaled)"),
                curvature=expr("sum(product * scaled)"),
                worst=expr("zeroifnull(max(abs(residual)))"),
            )
            release(previous)
            if totals["worst"] <= max_residual:
                return stored.select(*system.columns, "x")
            norm, curvature, carry = totals["norm"], totals["curvature"], 0.0
            if step is not None:
                carry = norm / previous_norm
                curvature -= carry * norm / step
            previous, previous_norm, step = stored, norm, norm / curvature
            heading, effect = (
                f"(scaled + {carry}D * heading)",
                f"(product + {carry}D * effect)",
            )
            state = stored.selectExpr(
                *system.columns,
                f"x + {step}D * {heading} AS x",
                f"residual - {step}D * {effect} AS residual",
                f"{heading} AS heading",
                f"{effect} AS effect",
            )
    raise ArithmeticError(
        f"the residual is still {totals['worst']} after {MAX_ITERATIONS} iterations"
    )
