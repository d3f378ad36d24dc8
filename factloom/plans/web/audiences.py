"""Graphs over the event log: hosts linked by shared visitors, and users linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from factloom.operators.graph.components import connected_components
from factloom.operators.similarity import overlapping_sets
from factloom.operators.skew import with_group_totals
from factloom.plans.web.model import read_events, filter_signed_in
from factloom.scratch import materialize


def host_audience_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Return the host pairs that share at least ``min_shared`` visitors, including crawlers."""
    audiences = (
        read_events(spark, data_dir).select("host", "user_id").dropna().distinct()
    )
    pairs = overlapping_sets(
        materialize(audiences, "audiences"), "host", "user_id", min_shared
    )
    return pairs.toDF("subject_host", "object_host", "shared_users", "jaccard")


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into connected components by shared devices, each identified by its minimum user id."""
    user_devices = (
        filter_signed_in(read_events(spark, data_dir))
        .selectExpr("user_id AS id", "device_id AS group")
        .distinct()
    )
    user_devices = materialize(user_devices, "device-usage")
    # All users of a device are in the same cluster, so assign it to one of them to avoid double counting.
    device_owners = (
        user_devices.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(F.min("id").alias("id"))
    )
    users = connected_components(user_devices).join(
        device_owners.groupBy("id").count(), "id", "left"
    )
    return with_group_totals(
        users,
        ["component"],
        cluster_id=F.min("id"),
        num_users=count("*"),
        num_devices=zeroifnull(F.sum("count")),
    ).selectExpr("id AS user_id", "cluster_id", "num_users", "num_devices")
