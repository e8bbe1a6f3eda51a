"""From message records to typed activity events.

Event order inside a session is (timestamp, ingest_ts, topic, kpartition,
koffset): event time first, then arrival, then the record identity, which
makes the order total.  A message's micro-batch is floor(ingest ms / 5000).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.parsing import accept_repeated_keys, parsed_event, repaired_event, valid_events_only
from sessionflow.functions.status import batch_of
from sessionflow.schemas import RECORD_KEY
from sessionflow.settings import BATCH_MS, DEFAULT_TOPICS
from sessionflow.sources.messages import RECORD_COLUMNS, spread_narrow_input, subscribe

EVENT_COLUMNS = ["userId", "sessionId", "activityType", "timestamp"]
EVENT_ORDER = ["timestamp", "ingest_ts", "topic", "kpartition", "koffset"]
ARCHIVE_ORDER = ["timestamp", "seq"]


def with_validity(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``valid`` (strict event check) and the four typed fields to records.

    Invalid and null values get ``valid = false``; no message can fail the job.
    """
    parsed = spread_narrow_input(accept_repeated_keys(records)).select("*", parsed_event(value_col).alias("_event"))
    return parsed.select(
        *[c for c in parsed.columns if c != "_event"],
        *[F.col(f"_event.{name}").alias(name) for name in ["valid", *EVENT_COLUMNS]],
    )


def parse_events(
    messages: DataFrame,
    topics: Iterable[str] | None = DEFAULT_TOPICS,
    batch_ms: int = BATCH_MS,
) -> DataFrame:
    """Valid events of the listed topics, copies NOT removed.

    For duplicate-insensitive consumers (min, max, runs over a total order)
    this avoids a shuffle on the record key.  Columns: the four event fields,
    the record identity, ``ingest_ts`` and ``batchId``.
    """
    recs = spread_narrow_input(subscribe(accept_repeated_keys(messages), topics).select(*RECORD_COLUMNS))
    parsed = recs.select(*RECORD_COLUMNS, valid_events_only())
    return parsed.select(
        *EVENT_COLUMNS,
        *RECORD_KEY,
        "ingest_ts",
        batch_of(F.col("ingest_ts"), batch_ms).alias("batchId"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Each record's event once.  Shuffles only the narrow parsed columns."""
    return events.dropDuplicates(RECORD_KEY)


def parse_messages(
    messages: DataFrame, topics: Iterable[str] | None = DEFAULT_TOPICS
) -> DataFrame:
    """One typed event per valid record of the listed topics."""
    return distinct_events(parse_events(messages, topics)).select(
        *EVENT_COLUMNS, *RECORD_KEY, "ingest_ts"
    )


def rejected_messages(
    messages: DataFrame, topics: Iterable[str] | None = DEFAULT_TOPICS
) -> DataFrame:
    """Records of the listed topics that the parser drops, null values included."""
    recs = spread_narrow_input(subscribe(accept_repeated_keys(messages), topics).select(*RECORD_COLUMNS))
    # A generator keeps the parse out of any pushed-down filter (one parse per row).
    record = F.struct(*RECORD_COLUMNS, parsed_event("value")["valid"].alias("_valid"))
    dropped = recs.select(F.inline(F.filter(F.array(record), lambda r: ~r["_valid"])))
    return dropped.select(*RECORD_COLUMNS).dropDuplicates(RECORD_KEY)


def repair_rejected(rejected: DataFrame) -> DataFrame:
    """Rejected records with ``event``: the event behind harmless slips, or null.

    Ids may have been sent as integers; a time as digits in quotes or with a
    fraction of zeros.  Nothing else is mended.
    """
    return accept_repeated_keys(rejected).select("*", repaired_event("value").alias("event"))


def archive_events(archive: DataFrame) -> DataFrame:
    """Usable archive rows (type and time present), copies NOT removed."""
    return archive.where(F.col("activityType").isNotNull() & F.col("timestamp").isNotNull())
