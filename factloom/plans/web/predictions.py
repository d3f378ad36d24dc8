"""Models trained on the event log: churn prediction, user segmentation and host traffic forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, length, log, log1p

from factloom.functions.bits import TOP_BIT, is_active_within, mask_bits_by_age
from factloom.operators.bitmaps import MONTH_DAYS, WEEK_DAYS
from factloom.operators.clustering import cluster_bitmaps
from factloom.operators.forecasting import forecast_counts
from factloom.operators.learning import fit_logistic
from factloom.periods import ONE_DAY, Period
from factloom.plans.web.engagement import user_bitmaps
from factloom.plans.web.model import (
    FIRST_MONTH_END,
    LOG_END,
    LOG_START,
    distinct_visits,
    read_events,
)
from factloom.scratch import materialize

_ONE_WEEK = WEEK_DAYS * ONE_DAY
# The default cutoff reserves the log's last week as a holdout for evaluating predictions.
_CUTOFF = LOG_END - _ONE_WEEK


def _build_churn_examples(
    history: DataFrame, feature_bits_col: str, label_bits_col: str
) -> tuple[DataFrame, list[str]]:
    """Return labeled examples for users active in ``feature_bits_col``, along with the feature column names.

    Features come from that bitmap. The ``churned`` label comes from ``label_bits_col``, the bitmap one week later.
    """
    bits = col(feature_bits_col)
    idle_days = TOP_BIT + 1 - length(F.bin(bits))
    observed_days = TOP_BIT + 2 - length(F.bin(bits.bitwiseAND(-bits)))
    features = {
        "idle_days": idle_days,
        "log_idle_days": log1p(idle_days),
        "log_days_known": log(observed_days),
        "log_active_days": log(bit_count(bits)),
        "days_last_week": bit_count(mask_bits_by_age(bits, 0, WEEK_DAYS - 1)),
    }
    churned = ~is_active_within(col(label_bits_col), WEEK_DAYS)
    return history.filter(bits != 0).withColumns(
        {**features, "churned": churned}
    ), list(features)


def user_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = _CUTOFF
) -> DataFrame:
    """Return each monthly active user's churn probability and actual outcome for the week after ``cutoff``.

    Churn means no activity during that week. A logistic regression is trained on recency and frequency
    features from one week earlier, whose labels are known at the cutoff. Events after the cutoff are used
    only to populate ``churned``.
    """
    snapshot_dates = {
        "week_before": cutoff - _ONE_WEEK,
        "at_cutoff": cutoff,
        "week_after": cutoff + _ONE_WEEK,
    }
    history = (
        user_bitmaps(
            read_events(spark, data_dir), cutoff - _ONE_WEEK, cutoff + _ONE_WEEK
        )
        .filter(col("snapshot_date").isin(*snapshot_dates.values()))
        .groupBy("user_id")
        .agg(
            *(
                expr(f"max(if(snapshot_date = '{day}', bits, 0)) AS {name}")
                for name, day in snapshot_dates.items()
            )
        )
    )
    history = materialize(history, "churn-history")
    probability = fit_logistic(
        *_build_churn_examples(history, "week_before", "at_cutoff"), label="churned"
    )
    scoring_examples, _ = _build_churn_examples(history, "at_cutoff", "week_after")
    return scoring_examples.select(
        "user_id", probability.alias("churn_probability"), "churned"
    )


def user_activity_segments(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_MONTH_END, segments: int = 5
) -> DataFrame:
    """Cluster monthly active users by their daily activity pattern over the last 31 days.

    K-means is initialized from equal-width buckets of active-day counts, so segments are ordered roughly
    from light to heavy usage.
    """
    bitmaps = materialize(
        user_bitmaps(read_events(spark, data_dir), as_of, as_of), "user-bitmaps"
    )
    initial_segment = expr(
        f"int(least((bit_count(bits) - 1) div {max(1, MONTH_DAYS // segments)}, {segments - 1}))"
    )
    return cluster_bitmaps(bitmaps, initial_segment, segments).select(
        "user_id", bit_count("bits").alias("active_days"), "segment", "squared_distance"
    )


def host_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = LOG_START,
    cutoff: date = _CUTOFF,
    days: int = WEEK_DAYS,
) -> DataFrame:
    """Forecast each host's daily hits from its history through ``cutoff``, returning predictions and actuals."""
    daily_hits = (
        distinct_visits(read_events(spark, data_dir))
        .groupBy("host", "event_date")
        .count()
    )
    daily_hits = materialize(
        daily_hits.filter(Period(start, cutoff + days * ONE_DAY).covers("event_date")),
        "host-hits",
    )
    return (
        forecast_counts(daily_hits, ["host"], "count", Period(start, cutoff), days)
        .join(
            daily_hits.withColumnRenamed("event_date", "forecast_date"),
            ["host", "forecast_date"],
            "left",
        )
        .selectExpr(
            "host",
            "forecast_date",
            "predicted AS predicted_hits",
            "coalesce(count, 0) AS actual_hits",
        )
    )
