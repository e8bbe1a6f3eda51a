"""Activity intervals: the rows of the ``sessionevents`` table.

A session's events, in event order, are cut into maximal runs of one
activity type (compared exactly).  Each run becomes an interval from its
first event to the next run's first event; the session's last run ends at
the session's last event.  'end' is an activity like any other here.  So
``view@0 view@10 click@20 view@30 end@40`` gives ``view 0-20, click 20-30,
view 30-40, end 40-40``: the intervals tile the session's span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.events import EVENT_ORDER
from sessionflow.operators.runs import coalesce_runs, with_next_run
from sessionflow.schemas import ACTIVITY_COLUMNS

# Interval merge order: by start, rows of the newer side first, then end, type.
NEW_SIDE, OLD_SIDE = 0, 1


def seed_activities(events: DataFrame) -> DataFrame:
    """Each event as a zero-length interval (start = end = its time)."""
    return events.select(
        "activityType",
        F.col("timestamp").alias("endTime"),
        "sessionId",
        F.col("timestamp").alias("startTime"),
        "userId",
    )


def event_runs(
    events: DataFrame, order: Sequence[str] = EVENT_ORDER, with_start_key: bool = False
) -> DataFrame:
    """Runs of events with interval bounds, counts, previous type and position.

    With ``with_start_key`` each run also carries ``startKey``, the full
    order key of its first event (a struct), which orders runs within a
    session across separate computations.
    """
    order = list(order)
    carry = ["userId", *order] if with_start_key else ["userId"]
    runs = coalesce_runs(
        events,
        key="sessionId",
        order=order,
        type_col="activityType",
        start_col="timestamp",
        end_col="timestamp",
        carry=carry,
    )
    if not with_start_key:
        return runs
    start_key = F.struct(*[F.col(c) for c in order]).alias("startKey")
    kept = [c for c in runs.columns if c not in order or c in ("userId",)]
    return runs.select(*kept, start_key)


def activity_intervals(events: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """The sessionevents rows for a set of events (copies are ignored)."""
    return event_runs(events, order).select(*ACTIVITY_COLUMNS)


def merge_intervals(old: DataFrame, new: DataFrame, keep_position: bool = False) -> DataFrame:
    """Re-coalesce published intervals with newly computed ones.

    Per session both sides are listed by startTime (new before old on equal
    start), endTime, activityType, and swept: an interval of the current
    type extends the current one to its end; another type closes the current
    one at its start.  This works on intervals, not events, so a late event
    inside a stored run can shorten that run -- the established merge rule
    of the published table, kept so incremental runs reproduce it.
    """
    both = old.select(*ACTIVITY_COLUMNS, F.lit(OLD_SIDE).alias("_side")).unionByName(
        new.select(*ACTIVITY_COLUMNS, F.lit(NEW_SIDE).alias("_side"))
    )
    runs = coalesce_runs(
        both,
        key="sessionId",
        order=["startTime", "_side", "endTime", "activityType", "userId"],
        type_col="activityType",
        start_col="startTime",
        end_col="endTime",
        carry=["userId"],
    )
    cols = [*ACTIVITY_COLUMNS, "run_pos"] if keep_position else ACTIVITY_COLUMNS
    return runs.select(*cols)


def timeline_gaps(runs: DataFrame) -> DataFrame:
    """The stretch between each run's last event and the first event of the next run.

    An interval ends where the next run starts, so its type is given this time as well.
    ``gap_ms`` is null where a long cannot hold it.  A session's last run has no gap.
    """
    return with_next_run(runs, "sessionId", "activityType").where("nextType IS NOT NULL").select(
        "sessionId",
        "run",
        "activityType",
        F.col("nextType").alias("next_type"),
        F.col("runEnd").alias("gap_start"),
        F.col("endTime").alias("gap_end"),
        F.try_subtract("endTime", "runEnd").alias("gap_ms"),
    )
