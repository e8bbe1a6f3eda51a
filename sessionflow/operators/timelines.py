"""Timelines: a session row together with its ordered list of intervals.

This is the per-session saved state of the tracker.  The list lives in one
row by definition, so a session's intervals are gathered with a partial
(map-side) ``collect_list`` and ordered once with ``sort_array`` on a
position key; nothing else about a session is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.status import expire_status, is_end_marker
from pyspark.sql import types as T

from sessionflow.schemas import ACTIVITY, ACTIVITY_COLUMNS, SESSION_COLUMNS, TIMELINE_COLUMNS

_LIST_TYPE = T.ArrayType(ACTIVITY)


def _activity_struct() -> Column:
    return F.struct(*[F.col(c) for c in ACTIVITY_COLUMNS])


def interval_lists(intervals: DataFrame, position: str = "run_pos") -> DataFrame:
    """One row per session: its intervals as a list ordered by ``position``."""
    lists = intervals.groupBy("sessionId").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(position).alias("p"), _activity_struct().alias("a")))
        ).alias("_l")
    )
    return lists.select("sessionId", F.col("_l.a").alias("activityDurationList"))


def nest_timelines(sessions: DataFrame, intervals: DataFrame, position: str = "run_pos") -> DataFrame:
    """Timeline rows: each session row with its interval list (null ids match)."""
    lists = interval_lists(intervals, position).withColumnRenamed("sessionId", "_sid")
    joined = sessions.join(lists, sessions["sessionId"].eqNullSafe(lists["_sid"]), "left")
    return joined.select(
        *SESSION_COLUMNS,
        F.coalesce(F.col("activityDurationList"), F.array().cast(_LIST_TYPE)).alias(
            "activityDurationList"
        ),
    )


def rebuild_timelines(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Timelines from the two published tables, which need not agree.

    One row per session of either table, null ids matching.  Every interval is
    kept as stored; the header's bounds cover the session's row and its intervals,
    in whichever order an older writer put them.  A session without a row takes its
    user from its first interval and has ended if an interval is an end marker.
    """
    row = F.struct("status", "userId")
    bounds = [F.least("startTime", "endTime").alias("low"), F.greatest("startTime", "endTime").alias("high")]
    order = ["startTime", "endTime", "activityType", "userId"]
    headers = sessions.select("sessionId", *bounds, row.alias("row"))
    listed = intervals.select("sessionId", *bounds, F.struct(*order, _activity_struct().alias("a")).alias("item"))
    merged = headers.unionByName(listed, allowMissingColumns=True).groupBy("sessionId").agg(
        F.min("low").alias("startTime"), F.max("high").alias("endTime"), F.max("row").alias("row"),
        F.sort_array(F.collect_list("item"))["a"].alias("activityDurationList"),
    )
    ended = F.exists("activityDurationList", lambda a: is_end_marker(a["activityType"]))
    alone = F.col("row").isNull()
    return merged.select(
        "startTime",
        "sessionId",
        "endTime",
        F.when(~alone, F.col("row.status")).when(ended, F.lit("end")).otherwise(F.lit("active")).alias("status"),
        F.when(alone, F.get("activityDurationList", F.lit(0))["userId"]).otherwise(F.col("row.userId")).alias("userId"),
        "activityDurationList",
    )


def explode_timelines(timelines: DataFrame) -> DataFrame:
    """One row per stored interval, fields as stored (empty or null lists vanish)."""
    return timelines.select(F.inline("activityDurationList")).select(*ACTIVITY_COLUMNS)


def timeline_headers(timelines: DataFrame) -> DataFrame:
    """The session-table part of each timeline row, list dropped."""
    return timelines.select(*SESSION_COLUMNS)


def expire_timelines(timelines: DataFrame, as_of_ms: int, timeout_ms: int) -> DataFrame:
    """Apply the idle timeout to stored timelines; everything else unchanged."""
    return timelines.select(
        "startTime",
        "sessionId",
        "endTime",
        expire_status(F.col("status"), F.col("endTime"), as_of_ms, timeout_ms).alias("status"),
        "userId",
        "activityDurationList",
    ).select(*TIMELINE_COLUMNS)


def repair_timeline_headers(timelines: DataFrame) -> DataFrame:
    """Widen each header to cover its own intervals; flag rows that changed.

    An older merge could lose a session's start, leaving the header's
    ``startTime`` later than its first interval (and, symmetrically, an end
    earlier than its last).  The interval list is kept as stored.
    """
    starts = F.array_min("activityDurationList.startTime")
    ends = F.array_max("activityDurationList.endTime")
    fixed_start = F.least("startTime", starts)
    fixed_end = F.greatest("endTime", ends)
    return timelines.select(
        fixed_start.alias("startTime"),
        "sessionId",
        fixed_end.alias("endTime"),
        "status",
        "userId",
        "activityDurationList",
        ((fixed_start != F.col("startTime")) | (fixed_end != F.col("endTime"))).alias("repaired"),
    )
