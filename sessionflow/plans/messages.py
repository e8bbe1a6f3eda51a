"""Jobs over the raw message log and the events parsed from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sessionflow.functions.render import json_text
from sessionflow.operators import events as ev
from sessionflow.operators import fields, quality, reports
from sessionflow.operators.sessions import batch_summaries
from sessionflow.plans.common import messages
from sessionflow.settings import DEFAULT_TOPICS, TIMEOUT_MS
from sessionflow.sources.messages import subscribed_records

Topics = Iterable[str]


def events(spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Valid events of the topics, redelivered copies still present."""
    return ev.parse_events(messages(spark, data_dir), topics)


def unique_events(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Valid events of the topics, each record once."""
    return ev.distinct_events(events(spark, data_dir, topics))


def read_subscribed_messages(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Each record of the subscribed topics once, raw value as stored."""
    return subscribed_records(messages(spark, data_dir), topics)


def parse_messages(spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Typed events of the valid records of the subscribed topics."""
    return ev.parse_messages(messages(spark, data_dir), topics)


def rejected_messages(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Subscribed records the parser drops, for inspection."""
    return ev.rejected_messages(messages(spark, data_dir), topics)


def events_to_json(spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS) -> DataFrame:
    """Each valid event re-rendered as a canonical four-field JSON message."""
    parsed = ev.parse_messages(messages(spark, data_dir), topics)
    return parsed.select(
        "topic",
        "kpartition",
        "koffset",
        json_text("userId", "sessionId", "activityType", "timestamp").alias("value"),
    )


def message_validity_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.message_validity_by_topic(messages(spark, data_dir))


def batch_validity_counts(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    return quality.batch_validity_counts(messages(spark, data_dir), topics)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redelivered_messages(messages(spark, data_dir))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.producer_retries(messages(spark, data_dir))


def multi_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.multi_user_sessions(unique_events(spark, data_dir))


def null_session_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_session_pool(events(spark, data_dir))


def heaviest_sessions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.heaviest_sessions(unique_events(spark, data_dir), k)


def ingest_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ingest_lag_quantiles(unique_events(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_daily_activity(unique_events(spark, data_dir))


def distinct_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct users are duplicate-insensitive, the event count is not.
    return reports.distinct_users_by_day(unique_events(spark, data_dir))


def distinct_users_by_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_users_by_day_approx(events(spark, data_dir))


def near_end_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.near_end_markers(events(spark, data_dir))


def ordered_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_event_lists(unique_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_events(events(spark, data_dir))


def reopened_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reopened_sessions(events(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    return reports.idle_gaps(events(spark, data_dir), timeout_ms)


def batch_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session within each micro-batch on its own (no timeout applies)."""
    return batch_summaries(events(spark, data_dir))




def message_fields(spark: SparkSession, data_dir: str, topics: Topics | None = None) -> DataFrame:
    """Fields and JSON types that the messages of all topics carry."""
    return fields.message_fields(subscribed_records(messages(spark, data_dir), topics))
