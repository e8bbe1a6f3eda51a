"""Jobs about users: missing sessions, visits, conversion, linked users, retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import funnel, groups, users
from sessionflow.operators.events import archive_events, distinct_events
from sessionflow.plans.common import archive
from sessionflow.plans.messages import events
from sessionflow.settings import TIMEOUT_MS

PURCHASE_STEPS = ("view", "add_to_cart", "checkout", "purchase")


def assign_missing_sessions(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Events without a session id and the session their user was in, if any."""
    return users.assign_missing_sessions(events(spark, data_dir), timeout_ms)


def user_visits(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Visits rebuilt from inactivity alone, whatever the session ids say."""
    return users.user_visits(distinct_events(events(spark, data_dir)), timeout_ms)


def conversion_funnel(spark: SparkSession, data_dir: str, steps: Sequence[str] = PURCHASE_STEPS) -> DataFrame:
    """Sessions per day that got to each step on the way to a purchase."""
    return funnel.conversion_funnel(events(spark, data_dir), steps)


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of user ids that share sessions, over the archive and the message log."""
    columns = ["userId", "sessionId"]
    return groups.linked_users(events(spark, data_dir).select(columns).unionByName(archive(spark, data_dir).select(columns)))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first week come back in later weeks, archive included."""
    columns = ["userId", "timestamp"]
    old = archive_events(archive(spark, data_dir)).select(columns)
    return users.user_retention(events(spark, data_dir).select(columns).unionByName(old))
