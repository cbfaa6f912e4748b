"""Find users with similar behaviour through pairwise similarity and clustering on service usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    from_json,
    greatest,
    length,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from auditloom.functions import events as ev
from auditloom.functions.text import is_non_empty
from auditloom.models.training import repartition_deterministically
from auditloom.operators.groups import salted_join_totals, count_rows_by_key
from auditloom.operators.similarity import find_similar_sets
from auditloom.session import run_concurrently
from auditloom.storage import materialize, materialize_with_metrics


def _count_user_calls(events: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate event counts, excluding events with no user name or a null in any of `columns`."""
    return ev.pre_aggregate(
        events.dropna(subset=columns), "user_name", *columns
    ).filter(is_non_empty("user_name"))


def find_similar_users(
    events: DataFrame, threshold: float = 0.5, min_pairs: int = 5
) -> DataFrame:
    """Return all user pairs whose (account, action) sets have a Jaccard similarity of at least `threshold`."""
    call_counts = _count_user_calls(events, "recipient_account_id", "event_name")
    # The length prefix prevents different (account, action) pairs from producing the same token.
    token = concat_ws(
        ":", length("recipient_account_id"), "recipient_account_id", "event_name"
    )
    user_tokens = call_counts.select(
        col("user_name").alias("owner"), token.alias("token")
    )
    return find_similar_sets(user_tokens, threshold, min_pairs).toDF(
        "user_a", "user_b", "similarity"
    )


def compute_service_shares(events: DataFrame, min_events: int) -> DataFrame:
    """Compute each service's `share` of a user's events, for users with at least `min_events` events."""
    call_counts = _count_user_calls(events, "event_source")
    service_counts = call_counts.groupBy("user_name", "event_source").agg(
        F.sum("event_count").alias("count")
    )
    # Each window partition holds only one row per service.
    totals = service_counts.withColumn(
        "event_count", F.sum("count").over(Window.partitionBy("user_name"))
    )
    active_users = totals.filter(col("event_count") >= min_events)
    return active_users.withColumn("share", col("count") / col("event_count")).drop(
        "count"
    )


def _to_sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from an array of (`dimension`, `share`) structs.

    Spark has no built-in function for this, but it can parse a vector from JSON.
    """
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries["dimension"],
        "values": entries["share"],
    }
    vector_struct = struct(
        struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    return from_json(to_json(vector_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _assign_clusters(shares: DataFrame, num_clusters: int, attempts: int) -> DataFrame:
    """Return `user_name` and `cluster_id` from the lowest-cost k-means run, using one feature per service."""
    # This unpartitioned window holds only one row per service, the same size as a centroid.
    feature_index = row_number().over(Window.orderBy("event_source")) - 1
    services = count_rows_by_key(shares, ["event_source"]).withColumn(
        "dimension", feature_index
    )
    services, service_metrics = materialize_with_metrics(services, services=count("*"))
    profile = sort_array(collect_list(struct("dimension", "share")))
    profiles = (
        salted_join_totals(shares, services, ["event_source"])
        .groupBy("user_name")
        .agg(profile.alias("profile"))
    )
    profiles, profile_metrics = materialize_with_metrics(profiles, users=count("*"))
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.select("user_name", lit(0).alias("cluster_id"))
    features = profiles.select(
        "user_name",
        _to_sparse_vector(service_metrics["services"], col("profile")).alias(
            "features"
        ),
    )
    training_df = repartition_deterministically(
        features, profile_metrics["users"], "user_name"
    ).persist()
    try:
        estimators = (
            KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id")
            for seed in range(attempts)
        )
        models = run_concurrently(
            shares.sparkSession,
            (partial(estimator.fit, training_df) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    finally:
        training_df.unpersist()
    return best_model.transform(features).drop("features")


def cluster_users(
    events: DataFrame, num_clusters: int = 8, min_events: int = 10, attempts: int = 3
) -> DataFrame:
    """Return each active user's cluster and the Euclidean distance from their service profile to its centroid."""
    shares = materialize(compute_service_shares(events, min_events))
    members = materialize(
        shares.join(_assign_clusters(shares, num_clusters, attempts), "user_name")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count_distinct("user_name").alias("users")
    )
    # Use exact decimal sums so the means do not depend on summation order.
    share_sums = members.groupBy("cluster_id", "event_source").agg(
        F.sum(col("share").cast("decimal(20,18)")).alias("sum")
    )
    centroids = (
        share_sums.join(cluster_sizes, "cluster_id")
        .withColumn("mean", col("sum").cast("double") / col("users"))
        .withColumn(
            "norm", F.sum(col("mean") ** 2).over(Window.partitionBy("cluster_id"))
        )
    )
    # |profile - mean|^2 = |mean|^2 + the sum of share * (share - 2 * mean) over the user's own services.
    user_term = F.sum(
        (col("share") * (col("share") - 2 * col("mean"))).cast("decimal(20,18)")
    ).cast("double")
    return (
        members.join(materialize(centroids), ["cluster_id", "event_source"])
        .groupBy("user_name", "event_count", "cluster_id")
        .agg(sqrt(greatest(F.max("norm") + user_term, lit(0.0))).alias("distance"))
    )
