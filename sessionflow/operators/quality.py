"""Message-log quality: validity per topic and batch, redeliveries, retries.

Record-level facts (copies, validity) are computed once per record key in a
first aggregation that spreads evenly, and only then rolled up per topic or
batch, which Spark combines map-side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.status import batch_of
from sessionflow.operators.events import with_validity
from sessionflow.schemas import RECORD_KEY
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS
from sessionflow.sources.messages import subscribe


def _records_with_validity(messages: DataFrame) -> DataFrame:
    """One row per record key: copies, validity, null value, ingest time."""
    checked = with_validity(messages.select(*RECORD_KEY, "value", "ingest_ts")).select(
        *RECORD_KEY, "valid", F.col("value").isNull().alias("_null"), "ingest_ts"
    )
    return checked.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("valid").cast("int")).alias("valid"),
        F.max(F.col("_null").cast("int")).alias("tombstone"),
        F.min("ingest_ts").alias("ingest_ts"),
    )


def message_validity_by_topic(messages: DataFrame) -> DataFrame:
    recs = _records_with_validity(messages)
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("valid").cast("long").alias("valid"),
        F.sum(((F.col("valid") == 0) & (F.col("tombstone") == 0)).cast("int"))
        .cast("long")
        .alias("invalid"),
        F.sum("tombstone").cast("long").alias("tombstones"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_copies"),
    )


def batch_validity_counts(
    messages: DataFrame,
    topics: Iterable[str] | None = DEFAULT_TOPICS,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    recs = _records_with_validity(subscribe(messages, topics))
    return recs.groupBy(batch_of(F.col("ingest_ts"), batch_ms).alias("batchId")).agg(
        F.sum("valid").cast("long").alias("valid"),
        F.sum(1 - F.col("valid")).cast("long").alias("dropped"),
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def producer_retries(messages: DataFrame) -> DataFrame:
    """Identical values held by two or more records of one topic.

    Values can be several KB, so the first pass groups 64-bit hashes (plus
    lengths) instead of texts; only records whose hash repeats are then
    grouped again by exact text, which keeps the result exact.
    """
    recs = (
        messages.where(F.col("value").isNotNull())
        .select(
            *RECORD_KEY,
            F.xxhash64("value").alias("_h"),
            F.length("value").alias("_len"),
            "ingest_ts",
        )
        .dropDuplicates(RECORD_KEY)
    )
    repeated = (
        recs.groupBy("topic", "_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
    candidates = messages.where(F.col("value").isNotNull()).select(
        *RECORD_KEY,
        "value",
        "ingest_ts",
        F.xxhash64("value").alias("_h"),
        F.length("value").alias("_len"),
    )
    matched = candidates.join(repeated, ["topic", "_h", "_len"], "left_semi").dropDuplicates(
        RECORD_KEY
    )
    return (
        matched.groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
        )
        .where(F.col("records") >= 2)
    )
