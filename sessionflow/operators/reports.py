"""Reports over events, sessions and activity intervals.

Every report is a plain aggregation or a window over pre-aggregated rows
(one row per session and micro-batch at most), so no report sends raw
events of one session to one task.  Counts that must see each record once
take de-duplicated events; min/max style reports do not need to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.status import epoch_ms, floor_div, is_end_marker, utc_day
from sessionflow.operators.events import distinct_events


def _sessions_incl_null(col: str = "sessionId") -> Column:
    """Distinct session ids where the null id counts as one more session."""
    return F.countDistinct(col) + F.max(F.col(col).isNull().cast("int"))


# ---------------------------------------------------------------- events ---


def multi_user_sessions(events: DataFrame) -> DataFrame:
    """Sessions whose events name two or more distinct users."""
    agg = events.groupBy("sessionId").agg(
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("userId").isNull(), 1)).alias("null_user_events"),
    )
    return agg.where(F.col("users") >= 2).select("sessionId", "users", "events", "null_user_events")


def null_session_pool(events: DataFrame) -> DataFrame:
    """Per topic, the events without a session id (copies counted once).

    Copies are identical, so the filter runs first and only the few
    id-less events are de-duplicated.
    """
    return (
        distinct_events(events.where(F.col("sessionId").isNull()))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("userId").alias("users"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def heaviest_sessions(events: DataFrame, k: int = 10) -> DataFrame:
    """The k sessions with most events (ties: sessionId ascending, null first)."""
    agg = events.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("userId").alias("users")
    )
    top = agg.orderBy(F.col("events").desc(), F.col("sessionId").asc_nulls_first()).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col("events").desc(), F.col("sessionId").asc_nulls_first())
    )
    return top.select(rank.cast("int").alias("rank"), "sessionId", "events", "users")


def ingest_lag_quantiles(events: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Per topic: exact event count and approximate p50/p95/p99 of ingest lag."""
    lag = F.try_subtract(epoch_ms(F.col("ingest_ts")), F.col("timestamp"))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = events.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(
        "topic",
        "events",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def user_daily_activity(events: DataFrame) -> DataFrame:
    """Per user and UTC day: events, sessions, first/last time, distinct types."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy("userId", utc_day(F.col("timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("sessionId").alias("sessions"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.countDistinct("activityType").alias("types"),
        )
    )


def distinct_users_by_day(events: DataFrame) -> DataFrame:
    """Exact distinct users and events (with a user) per UTC day."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.countDistinct("userId").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def distinct_users_by_day_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per UTC day: fixed memory per day."""
    return (
        events.where(F.col("userId").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("userId", rsd).alias("users_approx"))
    )


def near_end_markers(events: DataFrame) -> DataFrame:
    """Types that read as 'end' after trimming and lower-casing, but are not it."""
    # Unicode white space (Java's (?U)\s) plus the ASCII separators 0x1C-0x1F.
    trimmed = F.regexp_replace(F.col("activityType"), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    looks = F.lower(trimmed) == F.lit("end")
    return (
        distinct_events(events.where(looks & ~is_end_marker(F.col("activityType"))))
        .groupBy("activityType")
        .agg(F.count(F.lit(1)).alias("events"), _sessions_incl_null().alias("sessions"))
    )


def ordered_event_lists(events: DataFrame) -> DataFrame:
    """Per session, every event once, ordered by the event order."""
    item = F.struct(
        F.struct("timestamp", "ingest_ts", "topic", "kpartition", "koffset").alias("o"),
        F.struct("timestamp", "activityType", "userId", "ingest_ts").alias("e"),
    )
    lists = events.groupBy("sessionId").agg(F.sort_array(F.collect_list(item)).alias("_l"))
    return lists.select("sessionId", F.col("_l.e").alias("events"))


# ----------------------------------------------------- per-batch history ---


def late_events(events: DataFrame) -> DataFrame:
    """Events older than something their session delivered in an earlier batch.

    Per-batch maxima ignore copies, so copies are only removed from the
    (few) late events at the end instead of from every event up front.
    """
    per_batch = events.groupBy("sessionId", "batchId").agg(
        F.max("timestamp").alias("_bmax"), F.min("timestamp").alias("_bmin")
    )
    before = Window.partitionBy("sessionId").orderBy("batchId").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only batches whose earliest event is older than what came before can
    # hold late events; events meet that (usually small) set in the join.
    seen = (
        per_batch.select(
            F.col("sessionId").alias("_sid"),
            F.col("batchId").alias("_bid"),
            "_bmin",
            F.max("_bmax").over(before).alias("_seen"),
        )
        .where(F.col("_bmin") < F.col("_seen"))
        .drop("_bmin")
    )
    joined = events.join(
        seen,
        events["sessionId"].eqNullSafe(seen["_sid"]) & (events["batchId"] == seen["_bid"]),
    )
    late = joined.where(F.col("timestamp") < F.col("_seen")).select(
        "topic",
        "kpartition",
        "koffset",
        "sessionId",
        "batchId",
        "timestamp",
        # Null where the times lie further apart than a long can tell.
        F.try_subtract("_seen", "timestamp").alias("lateness_ms"),
    )
    return distinct_events(late)


def reopened_sessions(events: DataFrame) -> DataFrame:
    """Sessions that got events in a batch right after a batch holding 'end'."""
    per_batch = events.groupBy("sessionId", "batchId").agg(
        F.max(is_end_marker(F.col("activityType")).cast("int")).alias("_end")
    )
    w = Window.partitionBy("sessionId").orderBy("batchId")
    flagged = per_batch.select(
        "sessionId", "batchId", (F.lag("_end").over(w) == 1).alias("_reopen")
    ).where("_reopen")
    return flagged.groupBy("sessionId").agg(
        F.count(F.lit(1)).alias("reopenings"), F.min("batchId").alias("first_reopen_batch")
    )


def idle_gaps(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Stretches between consecutive distinct times of a session above the timeout.

    Times are bucketed by ``floor(t / timeout)``: two times in one bucket are
    less than the timeout apart, so a gap can only lie between the last time
    of a non-empty bucket and the first time of the next.  The window then
    runs over one row per session and bucket -- at most the session's span
    divided by the timeout, however many events it has.
    """
    width = max(int(timeout_ms), 1)
    per_bucket = events.groupBy("sessionId", floor_div(F.col("timestamp"), width).alias("_b")).agg(
        F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi")
    )
    following = Window.partitionBy("sessionId").orderBy("_b")
    pairs = per_bucket.select(
        "sessionId",
        F.col("_hi").alias("gap_start"),
        F.lead("_lo").over(following).alias("gap_end"),
    )
    # The length is null where the gap is longer than a long can tell.
    gaps = pairs.where("gap_end IS NOT NULL").withColumn("gap_ms", F.try_subtract("gap_end", "gap_start"))
    return gaps.where(F.coalesce(F.col("gap_ms") > F.lit(timeout_ms), F.lit(True)))


# --------------------------------------------------------------- sessions ---


def session_end_reasons(reasons: DataFrame) -> DataFrame:
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("sessions"))


def session_length_by_day(sessions: DataFrame) -> DataFrame:
    length = F.try_subtract("endTime", "startTime")
    return (
        sessions.groupBy(utc_day(F.col("startTime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.try_sum(length).alias("total_ms"),
            F.min(length).alias("min_ms"),
            F.max(length).alias("max_ms"),
        )
        .withColumn("avg_ms", F.col("total_ms") / F.col("sessions"))
    )


def session_length_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.try_subtract("endTime", "startTime"), [0.5, 0.9, 0.99], accuracy)
    return sessions.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def concurrent_sessions_by_minute(sessions: DataFrame) -> DataFrame:
    """Sessions open in each UTC minute (a session is open from its first to its last minute).

    Each session adds +1 at its first minute and -1 after its last; the
    deltas are summed per minute (combined map-side) and a running total over
    the minutes of the covered span gives the open count.  Work grows with
    the number of sessions and the span in minutes, never with how long
    individual sessions last.
    """
    first = floor_div(F.col("startTime"), 60_000)
    last = floor_div(F.col("endTime"), 60_000)
    # One pass over the sessions: +1 at the first minute, -1 after the last.
    marks = F.array(
        F.struct(first.alias("_m"), F.lit(1).alias("_d")),
        F.struct((last + 1).alias("_m"), F.lit(-1).alias("_d")),
    )
    deltas = (
        sessions.select(F.explode(marks).alias("x"))
        .groupBy(F.col("x._m").alias("_m"))
        .agg(F.sum("x._d").alias("_d"))
    )
    # Between two deltas the count stays as it is; only stretches with open
    # sessions are listed, so a lone far-off time costs nothing.
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = deltas.select(
        "_m",
        F.sum("_d").over(running).alias("open_sessions"),
        F.lead("_m").over(Window.orderBy("_m")).alias("_next"),
    )
    # Minutes outside the years 1 to 9999 have no timestamp and are left out.
    earliest, latest = -719_162 * 1440, 2_932_897 * 1440 - 1
    open_ = steps.where("open_sessions > 0").select(
        F.greatest("_m", F.lit(earliest)).alias("_from"),
        F.least(F.col("_next") - 1, F.lit(latest)).alias("_to"),
        "open_sessions",
    ).where("_from <= _to")
    # Days first, then the minutes of each: no list grows with a session's length in minutes.
    day = lambda minute: floor_div(F.col(minute), 1440)
    days = open_.select("*", F.explode(F.sequence(day("_from"), day("_to"))).alias("_day"))
    minutes = F.sequence(F.greatest("_from", F.col("_day") * 1440), F.least("_to", F.col("_day") * 1440 + 1439))
    # Dealt anew, so that a long stretch's minutes are listed by many tasks.
    counted = days.repartition("_day").select(F.explode(minutes).alias("_m"), "open_sessions")
    return counted.select(
        F.timestamp_millis(F.col("_m") * F.lit(60_000)).alias("minute"),
        F.col("open_sessions").cast("long").alias("open_sessions"),
    )


def top_users_by_session_time(sessions: DataFrame, k: int = 100) -> DataFrame:
    per_user = (
        sessions.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.try_sum(F.try_subtract("endTime", "startTime")).alias("total_ms"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
    order = [F.col("total_ms").desc(), F.col("userId").asc()]
    top = per_user.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "userId",
        "total_ms",
        "sessions",
    )


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    return (
        sessions.where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("startTime").alias("first_start"),
            F.max("endTime").alias("last_end"),
            F.try_sum(F.try_subtract("endTime", "startTime")).alias("total_ms"),
            F.count(F.when(F.col("status") == "end", 1)).alias("ended"),
        )
    )


# -------------------------------------------------------------- intervals ---


def activity_time_by_type(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("activityType").agg(
        F.count(F.lit(1)).alias("intervals"),
        _sessions_incl_null().alias("sessions"),
        F.try_sum(F.try_subtract("endTime", "startTime")).alias("total_ms"),
    )


def activity_transitions(runs: DataFrame) -> DataFrame:
    """Counts of (previous run type -> run type) within sessions."""
    return (
        runs.where(F.col("prevType").isNotNull())
        .groupBy(F.col("prevType").alias("from_type"), F.col("activityType").alias("to_type"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def session_paths(runs: DataFrame) -> DataFrame:
    """Per session, the activity types of its runs in run order."""
    lists = runs.groupBy("sessionId").agg(
        F.sort_array(F.collect_list(F.struct("run_pos", "activityType"))).alias("_l")
    )
    return lists.select(
        "sessionId",
        F.col("_l.activityType").alias("path"),
        F.size("_l").cast("long").alias("runs"),
    )


def top_session_paths(paths: DataFrame, k: int = 20) -> DataFrame:
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.col("sessions").desc(), F.col("path").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "path", "sessions"
    )


# -------------------------------------------------------------- snapshots ---


def snapshot_consistency(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Sessions whose published bounds disagree with their published intervals."""
    s = sessions.select(
        F.col("sessionId").alias("_ss"),
        F.least("startTime", "endTime").alias("s_start"),
        F.greatest("startTime", "endTime").alias("s_end"),
    ).dropDuplicates(["_ss"])
    a = intervals.groupBy(F.col("sessionId").alias("_as")).agg(
        F.min("startTime").alias("a_start"), F.max("endTime").alias("a_end")
    )
    j = s.join(a, s["_ss"].eqNullSafe(a["_as"]), "full_outer")
    sid = F.when(F.col("_ss").isNotNull() | F.col("s_start").isNotNull(), F.col("_ss")).otherwise(
        F.col("_as")
    )
    bad = (
        F.col("s_start").isNull()
        | F.col("a_start").isNull()
        | (F.col("s_start") != F.col("a_start"))
        | (F.col("s_end") != F.col("a_end"))
    )
    return j.where(bad).select(sid.alias("sessionId"), "s_start", "s_end", "a_start", "a_end")
