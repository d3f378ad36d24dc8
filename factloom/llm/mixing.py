"""Mix sources to target weights using full copies, plus Pareto order sampling for the remainder.

If a source's target is 2.4 times its size, every document gets two copies, and a sample totalling 0.4 times
the source size gets a third. For sampling, each document has an inclusion probability ``p`` and a uniform
random value ``u``, and is ranked by ``(u / (1 - u)) / (p / (1 - p))`` (Rosén, 1997). The sample is a prefix
of that ranking. Its size is fixed in advance and uses the same unit as the targets: a document count if all
sizes are 1, or a word count if sizes are in words, accurate to within half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from factloom.llm.frames import pack_rows, uniform_hash, unpack_rows
from factloom.operators.ranking import with_position, with_exclusive_prefix_sums
from factloom.operators.skew import join_lookup
from factloom.scratch import materialize, materialize_with_metrics, release

_BUCKETS_PER_LOG_UNIT = 256


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = with_position(
        docs.select(col(source_column).alias("source")).distinct(),
        asc_nulls_last("source"),
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        get(weights, (col("position") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key_columns: Sequence[Column | str],
    source_column: str = "source",
    preference: Column | None = None,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The budget, ``budget_share`` times the total size, is allocated in proportion to the ``weight`` of each
    ``source`` in ``weights``; unlisted sources get 0. Targets are capped at ``max_copies`` times the source
    size, and the excess is redistributed to the other sources by weight. Within a source, the probability
    of an extra copy is proportional to ``preference`` (the size by default), capped at 1.

    Sampling uses a hash of ``seed`` and ``key_columns``, so it is deterministic across reruns and task
    retries, and duplicate rows are either all sampled or all skipped. Null is treated as a regular source.
    A null size or preference counts as 0, and such rows get no extra copy. Input columns are preserved
    unless they share a name with one of the four output columns. Documents are never truncated, so a source
    may miss its target by up to half of a very long document. Empty input produces empty output.
    """
    keyed = pack_rows(
        docs,
        source=_source_key(source_column),
        size=greatest(size, lit(0)).cast("long"),
        preference=greatest(size if preference is None else preference, lit(0)).cast(
            "double"
        ),
        draw=uniform_hash(lit(seed), *key_columns),
    )
    sampling_units = materialize(keyed.drop("row"), "mix-units")
    targets = _compute_source_targets(sampling_units, weights, budget_share, max_copies)
    scales = materialize(
        targets.join(
            _compute_probability_scales(sampling_units, targets), "source", "left"
        ),
        "mix-scales",
    )
    plan = materialize(
        scales.join(_compute_rank_cutoffs(sampling_units, scales), "source", "left"),
        "mix-plan",
    )
    release(sampling_units, targets, scales)
    copies = col("whole_copies") + when(
        _pareto_rank() <= col("last_rank"), 1
    ).otherwise(0)
    planned = join_lookup(keyed, plan, ["source"]).withColumn("copies", copies)
    return unpack_rows(planned, "size", "source_size", "target", "copies")


def repeat_rows(planned: DataFrame) -> DataFrame:
    """Explode each row from ``plan_mix`` into ``copies`` rows with a zero-based ``copy`` index."""
    return planned.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(column).alias("name"))


def _log_bucket(column: str) -> Column:
    return floor(log(col(column) + 1e-300) * _BUCKETS_PER_LOG_UNIT)


def _compute_water_filling_levels(items: DataFrame) -> DataFrame:
    """For each ``pool``, find the ``level`` at which ``min(cap, level * weight)`` sums to its ``budget``.

    Items saturate in order of ``cap / weight``. Each item gives an estimate of the level by assuming that
    only the preceding items are capped. No estimate exceeds the true level and one is exact, so the level
    is the maximum of the estimates.
    """
    with_saturation = items.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    prefix_sums = with_exclusive_prefix_sums(
        with_saturation,
        ["pool"],
        _log_bucket("full_at"),
        ["full_at"],
        cap_before=col("cap"),
        weight_before=col("weight"),
    )
    estimate = expr(
        "(budget - cap_before) / greatest(pool_weight - weight_before, weight)"
    )
    return prefix_sums.groupBy("pool").agg(F.max(estimate).alias("level"))


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` and split it into ``whole_copies`` and a ``remainder`` to sample."""
    sizes = sampling_units.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(col("size") * col("preference")).alias("preferred_size"),
    )
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    weighted = sizes.join(source_weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, totals = materialize_with_metrics(
        weighted.withColumns(
            {"pool": lit(0), "cap": col("source_size") * float(max_copies)}
        ),
        "mix-sources",
        size=zeroifnull(F.sum("source_size")),
        weight=zeroifnull(F.sum("weight")),
    )
    pool_columns = {
        "budget": lit(budget_share * totals["size"]),
        "pool_weight": lit(totals["weight"]),
    }
    targets = materialize(
        join_lookup(
            sources,
            _compute_water_filling_levels(sources.withColumns(pool_columns)),
            ["pool"],
            "left",
        )
        .withColumn("target", expr("least(cap, zeroifnull(level) * weight)"))
        .withColumn(
            "whole_copies",
            expr("int(zeroifnull(try_divide(target, source_size)) + 1e-12)"),
        )
        .withColumn(
            "remainder", expr("greatest(target - whole_copies * source_size, 0)")
        )
        .select(
            "source",
            "source_size",
            "preferred_size",
            "target",
            "whole_copies",
            "remainder",
        ),
        "mix-targets",
    )
    release(sources)
    return targets


def _compute_probability_scales(
    sampling_units: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find each source's ``scale`` so probabilities ``min(1, scale * preference)`` fill its remainder in expectation."""
    size_by_preference = sampling_units.groupBy("source", "preference").agg(
        F.sum("size").alias("cap")
    )
    items = join_lookup(size_by_preference, targets, ["source"]).selectExpr(
        "source AS pool",
        "cap",
        "cap * preference AS weight",
        "remainder AS budget",
        "preferred_size AS pool_weight",
    )
    return _compute_water_filling_levels(items).toDF("source", "scale")


def _pareto_rank() -> Column:
    """Return the random odds divided by the inclusion odds: 0 if the probability is 1, and null if it is 0."""
    probability = least(zeroifnull("scale") * col("preference"), lit(1.0))
    return col("draw") / (1 - col("draw")) * try_divide(1 - probability, probability)


def _compute_rank_cutoffs(sampling_units: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's cutoff, ``last_rank``, at which the cumulative size is closest to the remainder."""
    ranks = (
        join_lookup(sampling_units, sources, ["source"])
        .withColumn("rank", _pareto_rank())
        .filter("rank IS NOT NULL")
        .groupBy("source", "remainder", "rank")
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_exclusive_prefix_sums(
            ranks, ["source"], _log_bucket("rank"), ["rank"], size_before=col("size")
        )
        .filter("size_before + size / 2 <= remainder")
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
