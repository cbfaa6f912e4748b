"""Train a classifier on analyst verdicts to identify malicious events."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
)

from auditloom.functions import events as ev
from auditloom.functions.times import DAY, slot
from auditloom.models.training import repartition_deterministically
from auditloom.operators.groups import (
    salted_join_totals,
    salted_lookup,
    aggregate_by,
    with_group_aggregates,
)
from auditloom.operators.key_sets import KeySet
from auditloom.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = (
    "event_name",
    "aws_region",
    "user_agent",
    "user_type",
    "error_code",
    "network",
)

# These features measure how typical an address, region or user agent is for the actor. They
# generalise to attackers whose addresses and tools do not appear in the labelled data.
NUMERIC_FEATURES = (
    "address_share",
    "address_days",
    "address_rate",
    "address_errors",
    "region_share",
    "agent_share",
)

_CONTEXT_KEYS = ["actor", "source_ip_address", "aws_region", "user_agent"]

# Replaces nulls so that they form their own category and match in joins.
_NULL_PLACEHOLDER = "-"

_HASH_BUCKETS = 2**14
_REGULARISATION = 0.01


def _scaled_log(count: Column) -> Column:
    return log1p(count) / 3


def _compute_context_features(calls: DataFrame) -> DataFrame:
    """Compute `NUMERIC_FEATURES` and `row_count` for each combination of actor, address, region and user agent."""
    error_count = count_if(col("error_code") != _NULL_PLACEHOLDER)
    daily_counts = materialize(
        calls.groupBy(*_CONTEXT_KEYS, "day").agg(
            F.count("*").alias("calls"), error_count.alias("errors")
        )
    )
    total_calls = F.sum("calls")
    actor_stats = with_group_aggregates(
        daily_counts,
        aggregate_by(
            "actor",
            "source_ip_address",
            from_address=total_calls,
            refused=F.sum("errors"),
            days=count_distinct("day"),
        ),
        aggregate_by("actor", "aws_region", in_region=total_calls),
        aggregate_by("actor", "user_agent", with_agent=total_calls),
        aggregate_by("actor", in_all=total_calls),
    )
    features = actor_stats.select(
        *_CONTEXT_KEYS,
        "calls",
        (col("from_address") / col("in_all")).alias("address_share"),
        _scaled_log(col("days")).alias("address_days"),
        _scaled_log(col("from_address") / col("days")).alias("address_rate"),
        (col("refused") / col("from_address")).alias("address_errors"),
        (col("in_region") / col("in_all")).alias("region_share"),
        (col("with_agent") / col("in_all")).alias("agent_share"),
    )
    return features.groupBy(*_CONTEXT_KEYS, *NUMERIC_FEATURES).agg(
        F.sum("calls").alias("row_count")
    )


def _prepare_calls(events: DataFrame) -> DataFrame:
    """Select `event_id`, `day`, `CATEGORICAL_FEATURES` and the context keys for each record with an event ID."""
    parsed_df = ev.with_response(
        ev.with_identity(events, *ev.ACTOR_FIELDS), "error_code"
    )
    enriched_df = parsed_df.withColumns(
        {"actor": ev.actor(), "network": ev.network(col("source_ip_address"))}
    )
    string_columns = list(dict.fromkeys([*_CONTEXT_KEYS, *CATEGORICAL_FEATURES]))
    day = coalesce(slot("event_time", DAY), lit(0)).alias("day")
    return (
        enriched_df.dropna(subset="event_id")
        .select("event_id", day, *string_columns)
        .fillna(_NULL_PLACEHOLDER)
    )


def _join_context_features(calls: DataFrame, context_features: DataFrame) -> DataFrame:
    return salted_join_totals(calls, context_features, _CONTEXT_KEYS).drop(
        "day", "row_count"
    )


def build_event_features(events: DataFrame) -> DataFrame:
    """Build the categorical and numeric features that `score` expects for each record with an event ID.

    The features do not depend on verdicts.
    """
    calls = materialize(_prepare_calls(events))
    return _join_context_features(calls, materialize(_compute_context_features(calls)))


def build_training_labels(verdicts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one `label` per event by majority vote of the verdicts before `cutoff`. Ties count as malicious."""
    training_verdicts = verdicts.filter(
        col("is_malicious").isNotNull() & (col("labelled_at") < cutoff)
    )
    malicious_share = avg(col("is_malicious").cast("int"))
    return training_verdicts.groupBy("event_id").agg(
        (malicious_share >= 0.5).cast("double").alias("label")
    )


def train(labelled_features: DataFrame, model_path: str) -> bool:
    """Fit and save a logistic regression model. Return False without saving if the training set is empty."""
    training_df, metrics = materialize_with_metrics(
        labelled_features.distinct(), rows=F.count("*")
    )
    if not metrics["rows"]:
        return False
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    # Disable standardisation so that regularisation shrinks the weights of values with few labelled examples.
    classifier = LogisticRegression(
        family="binomial",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, classifier]).fit(
        repartition_deterministically(
            training_df, metrics["rows"], *training_df.columns
        )
    )
    model.write().overwrite().save(model_path)
    return True


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Compute each event's `risk_score` with the saved model, taking the maximum across duplicate records."""
    predictions = PipelineModel.load(model_path).transform(features)
    risk_score = F.round(vector_to_array("probability")[1], 9)
    return predictions.groupBy("event_id").agg(F.max(risk_score).alias("risk_score"))


def train_and_score(
    events: DataFrame, verdicts: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on verdicts recorded before `cutoff`, then score every event with the saved model."""
    calls = materialize(_prepare_calls(events))
    labels = materialize(build_training_labels(verdicts, cutoff))
    context_features = materialize(_compute_context_features(calls))
    candidate_calls = materialize(KeySet(labels, "event_id").likely(calls).distinct())
    if train(
        _join_context_features(
            salted_lookup(candidate_calls, labels, ["event_id"]), context_features
        ),
        model_path,
    ):
        scores = score(_join_context_features(calls, context_features), model_path)
    else:
        log.warning(
            "No verdict before %s names a known event; all events score alike", cutoff
        )
        scores = calls.select("event_id", lit(0.5).alias("risk_score")).distinct()
    return scores.join(labels, "event_id", "left").select(
        "event_id", col("label").isNotNull().alias("in_training"), "risk_score"
    )
