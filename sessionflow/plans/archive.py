"""Session rules applied in batch to the historical event archive.

Archive rows already carry their delivering micro-batch (``batchId``) and a
delivery sequence number (``seq``) that orders ties; rows repeating a
``seq`` are copies.  Rows without a type or time cannot be placed and are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.activities import event_runs
from sessionflow.operators.events import ARCHIVE_ORDER, archive_events
from sessionflow.operators.sessions import finalize_sessions, session_state
from sessionflow.operators.timelines import nest_timelines
from sessionflow.plans.common import archive, archive_clock
from sessionflow.plans.messages import unique_events
from sessionflow.schemas import ACTIVITY_COLUMNS
from sessionflow.settings import TIMEOUT_MS, scratch_path
from sessionflow.sources.archive import append_events, read_archive


def archive_sessions(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """The sessions table of the archive, honouring each row's micro-batch."""
    arch = archive(spark, data_dir)
    clock = as_of_ms if as_of_ms is not None else archive_clock(arch)
    state = session_state(archive_events(arch), "batchId", ARCHIVE_ORDER)
    return finalize_sessions(state, clock, timeout_ms)


def archive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_runs(archive_events(archive(spark, data_dir)), ARCHIVE_ORDER)


def archive_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessionevents table of the archive (micro-batches play no part)."""
    return archive_runs(spark, data_dir).select(*ACTIVITY_COLUMNS)


def activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs spanning their own first to last event, with event counts."""
    return archive_runs(spark, data_dir).select(
        "activityType",
        F.col("runEnd").alias("endTime"),
        "sessionId",
        "startTime",
        "userId",
        F.col("items").alias("events"),
    )


def archive_timelines(
    spark: SparkSession, data_dir: str, as_of_ms: int | None = None, timeout_ms: int = TIMEOUT_MS
) -> DataFrame:
    """Each archived session's row with its ordered interval list."""
    sessions = archive_sessions(spark, data_dir, as_of_ms, timeout_ms)
    return nest_timelines(sessions, archive_runs(spark, data_dir))


def archive_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the message log's events to an archive, each once ever; returns the new rows.

    ``root`` holds the archive (event_archive) and the notes of what it was given.
    Without it, a copy of the stored archive is written to a fresh folder first.
    """
    if root is None:
        root = scratch_path(spark, "archive")
        archive(spark, data_dir).write.parquet(f"{root}/event_archive")
    path = f"{root}/event_archive"
    first = append_events(unique_events(spark, data_dir), path, f"{root}/notes")
    return read_archive(spark, path).where(F.col("seq") >= first)
