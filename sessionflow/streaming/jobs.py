"""Runnable streaming jobs over stored data (replays of the log or archive).

Each job runs the streaming query to completion over what is stored
(``availableNow``) and returns the table it published.  Pointed at a broker
(:func:`sessionflow.sources.messages.read_kafka_stream`) with a processing
time trigger, the same :class:`SessionTablesJob` runs indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.events import ARCHIVE_ORDER, archive_events
from sessionflow.plans.common import archive, archive_clock, log_clock, messages, table_path
from sessionflow.schemas import ARCHIVE, MESSAGE
from sessionflow.settings import TIMEOUT_MS, scratch_path
from sessionflow.sources.messages import RECORD_COLUMNS, distinct_records, read_message_files_stream, stream_glob
from sessionflow.streaming.expiry import IdleExpiryJob
from sessionflow.streaming.feeds import batch_validity_stream, read_batch_validity, subscribed_records_stream
from sessionflow.streaming.live import LiveSessionsJob
from sessionflow.streaming.pipeline import SessionTablesJob


def run_message_stream(
    spark: SparkSession,
    folder: str,
    as_of_ms: int | None,
    timeout_ms: int = TIMEOUT_MS,
    timelines: bool = False,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> SessionTablesJob:
    """Replay message files in ``folder`` through the streaming job."""
    job = SessionTablesJob(
        root=root or scratch_path(spark, "session-stream"),
        as_of_ms=as_of_ms,
        timeout_ms=timeout_ms,
        timelines_table="timelines" if timelines else None,
    )
    job.run_available(read_message_files_stream(spark, folder, max_files_per_trigger))
    return job


def _log_run(spark: SparkSession, data_dir: str, as_of_ms, timeout_ms, timelines=False):
    clock = as_of_ms if as_of_ms is not None else log_clock(messages(spark, data_dir))
    return run_message_stream(
        spark, table_path(data_dir, "event_messages"), clock, timeout_ms, timelines
    )


def stream_sessions_table(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """The sessions table the streaming job publishes after the stored log."""
    return _log_run(spark, data_dir, as_of_ms, timeout_ms).published(spark, "sessions")


def stream_activity_table(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """The sessionevents table the streaming job publishes after the stored log."""
    return _log_run(spark, data_dir, as_of_ms, timeout_ms).published(spark, "sessionevents")


def stream_timelines_state(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Per-session rows with interval lists, as the streaming job keeps them."""
    job = _log_run(spark, data_dir, as_of_ms, timeout_ms, timelines=True)
    return job.published(spark, "timelines")


def live_clock_sessions(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """The sessions job judging idleness by the wall clock at each trigger."""
    job = LiveSessionsJob(scratch_path(spark, "live-sessions"), timeout_ms=timeout_ms, wall_clock=True)
    job.run_available(read_message_files_stream(spark, table_path(data_dir, "event_messages")))
    return job.sessions(spark)


def stream_session_updates(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """The change feed that the sessions job appends to while it streams the stored log."""
    job = SessionTablesJob(scratch_path(spark, "session-stream"), as_of_ms=0, timeout_ms=timeout_ms, change_feed=True)
    job.run_available(read_message_files_stream(spark, table_path(data_dir, "event_messages")))
    return job.changes(spark)


def batch_validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and dropped messages per micro-batch, counted while the stored log streams by."""
    root = scratch_path(spark, "batch-validity")
    log = read_message_files_stream(spark, table_path(data_dir, "event_messages"))
    batch_validity_stream(log, root).trigger(availableNow=True).start().awaitTermination()
    return read_batch_validity(spark, root)


def read_subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the subscribed topics once, as the stream of the stored log delivered it."""
    root = scratch_path(spark, "subscribed-messages")
    log = read_message_files_stream(spark, table_path(data_dir, "event_messages"))
    subscribed_records_stream(log, root).trigger(availableNow=True).start().awaitTermination()
    return distinct_records(spark.read.schema(MESSAGE).parquet(f"{root}/messages").select(*RECORD_COLUMNS))


def run_archive_stream(
    spark: SparkSession,
    folder: str,
    as_of_ms: int,
    timeout_ms: int = TIMEOUT_MS,
    max_files_per_trigger: int | None = None,
) -> SessionTablesJob:
    """Replay archive files in ``folder`` through the streaming job."""
    job = SessionTablesJob(
        root=scratch_path(spark, "archive-stream"),
        topics=None,
        as_of_ms=as_of_ms,
        timeout_ms=timeout_ms,
        order=tuple(ARCHIVE_ORDER),
        to_events=archive_events,
    )
    reader = spark.readStream.schema(ARCHIVE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    job.run_available(reader.parquet(stream_glob(folder)))
    return job


def archive_stream_replay(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """The archive replayed as a stream; rows carry their delivering batch.

    The session fold is keyed on each row's ``batchId`` rather than on the
    micro-batch that happens to carry it, so the result is the same however
    the stored rows are cut into micro-batches.
    """
    clock = as_of_ms if as_of_ms is not None else archive_clock(archive(spark, data_dir))
    job = run_archive_stream(spark, table_path(data_dir, "event_archive"), clock, timeout_ms)
    return job.published(spark, "sessions")


def idle_expiry_stream(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Replay the stored log through the idle-expiry stream; returns the notices."""
    job = IdleExpiryJob(scratch_path(spark, "idle-expiry"), timeout_ms=timeout_ms)
    job.run_available(read_message_files_stream(spark, table_path(data_dir, "event_messages")))
    return job.notices(spark)


def sessions_history(spark: SparkSession, data_dir: str, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Replay the stored log through the live sessions table; returns all versions of its rows."""
    job = LiveSessionsJob(scratch_path(spark, "live-sessions"), timeout_ms=timeout_ms)
    job.run_available(read_message_files_stream(spark, table_path(data_dir, "event_messages")))
    return job.history(spark)
