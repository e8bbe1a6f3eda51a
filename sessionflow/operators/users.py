"""Operators over a user's events, whatever sessions those carry.

One user can have a large part of all events, so no operator here puts a user's
events into one task.  Time is cut into slots or days first; what crosses their
edges is settled afterwards on one small row per user and slot or day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.status import floor_div, utc_day
from sessionflow.operators.events import EVENT_ORDER
from sessionflow.schemas import RECORD_KEY
from sessionflow.settings import ensure_checkpoint_dir

DAY_MS = 86_400_000


def written_once(rows: DataFrame) -> DataFrame:
    """The rows, kept in the shared checkpoint folder because two steps read them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def assign_missing_sessions(events: DataFrame, timeout_ms: int, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Events without a session id, with the session their user was in at that time.

    That is the session of the user's last event that has one, not after the
    event and at most ``timeout_ms`` before it; null if there is none.  Copies of
    a record give one row.

    The event looked for lies in the same slot of ``timeout_ms`` or in the one
    before.  A window over each user and slot finds the first kind and leaves the
    last session event of every slot for the second.
    """
    width = max(int(timeout_ms), 1)
    known = F.struct(*order, "sessionId")
    slots = events.select(
        "userId", "sessionId", "activityType", *dict.fromkeys([*RECORD_KEY, *order]),
        floor_div(F.col("timestamp"), width).alias("slot"),
        F.when(F.col("sessionId").isNotNull() & F.col("userId").isNotNull(), known).alias("known"),
    )
    slot = Window.partitionBy("userId", "slot")
    so_far = slot.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = slots.select("*", F.max("known").over(so_far).alias("near"), F.max("known").over(slot).alias("last"))
    found = written_once(found.where(F.col("sessionId").isNull() | (F.col("known") == F.col("last"))).drop("last"))

    missing = found.where("sessionId IS NULL").dropDuplicates(RECORD_KEY)
    before = found.where("known IS NOT NULL").groupBy(F.col("userId").alias("_user"), (F.col("slot") + 1).alias("_slot"))
    before = before.agg(F.max("known").alias("before"))
    joined = missing.join(before, (F.col("userId") == F.col("_user")) & (F.col("slot") == F.col("_slot")), "left")
    latest = F.coalesce("near", "before")
    close = F.try_subtract(F.col("timestamp"), latest["timestamp"]) <= F.lit(timeout_ms)
    return joined.select(
        *RECORD_KEY, "userId", "activityType", "timestamp", F.when(close, latest["sessionId"]).alias("sessionId")
    )


def user_visits(events: DataFrame, timeout_ms: int) -> DataFrame:
    """Visits of each user: events no more than ``timeout_ms`` apart, over all sessions.

    Takes distinct events.  Those without a user are left out.  Events of one slot
    of ``timeout_ms`` always belong together, so they are added up first.  Each
    user's days are then cut into visits on their own, and visits that go on over
    midnight are joined by one row per user and day.
    """
    width = max(int(timeout_ms), 1)
    slots = events.where("userId IS NOT NULL").groupBy(
        "userId", "sessionId", floor_div(F.col("timestamp"), width).alias("slot")
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"))

    # A slot's day is that of its start; the first slot of a day may begin just before it.
    day = Window.partitionBy("userId", "day")
    earlier = day.orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    same = Window.partitionBy("userId", "day", "slot")
    so_far = day.orderBy("slot").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    slots = slots.withColumn("day", floor_div(F.col("slot"), max(DAY_MS // width, 1)))
    slots = slots.select("*", F.min("first").over(same).alias("begin"), F.max("last").over(earlier).alias("before"))
    begins = F.when(_apart("begin", "before", timeout_ms), F.col("begin"))
    parts = written_once(slots.withColumn("visit", F.max(begins).over(so_far)).drop("begin", "before"))

    days = parts.groupBy("userId", "day").agg(
        F.min("visit").alias("opening"), F.max("visit").alias("closing"), F.max("last").alias("end")
    )
    # Where the day's opening part goes on from the day before, it has that visit's start.
    user = Window.partitionBy("userId").orderBy("day")
    days = days.withColumn("alone", _apart("opening", F.lag("end").over(user), timeout_ms))
    start = F.when(F.col("alone") | (F.col("closing") != F.col("opening")), F.col("closing"))
    carried = F.last(start, ignorenulls=True).over(user.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("userId", "day", F.col("opening").alias("visit"), F.when(~F.col("alone"), carried).alias("start"))
    joined = parts.join(days.where("start IS NOT NULL"), ["userId", "day", "visit"], "left")

    # Sessions first: a visit's distinct sessions are then its rows that have one.
    per_session = joined.groupBy("userId", F.coalesce("start", "visit").alias("visit_start"), "sessionId").agg(
        F.max("last").alias("last"), F.sum("events").alias("events")
    )
    return per_session.groupBy("userId", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("events").alias("events"), F.count("sessionId").alias("sessions")
    )


def _apart(later: str, earlier, timeout_ms: int):
    """Whether two times lie more than the timeout apart; true without an earlier one."""
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    # The difference is null where it is more than a long can tell.
    return F.coalesce(F.try_subtract(F.col(later), earlier) > F.lit(timeout_ms), F.lit(True))


def user_retention(events: DataFrame) -> DataFrame:
    """How many users of each first week are active in every week after it.

    Takes userId and timestamp.  Weeks begin on Monday, UTC; events without a user or
    outside the years 1 to 9999 do not count.  Returns first_week (its Monday), week
    (weeks since then), users, and their share of all users of that first week.
    """
    # Days since 1970 plus 3 is a multiple of 7 on Mondays.
    week = floor_div(F.unix_date(utc_day(F.col("timestamp"))) + 3, 7)
    active = events.where("userId IS NOT NULL").select("userId", week.alias("at")).where("at IS NOT NULL").distinct()
    # One row per user and week; a user has no more than there are weeks.
    first = F.min("at").over(Window.partitionBy("userId"))
    counts = active.select("at", first.alias("first")).groupBy("first", "at").agg(F.count(F.lit(1)).alias("users"))
    every = F.max(F.when(F.col("at") == F.col("first"), F.col("users"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_from_unix_date((F.col("first") * 7 - 3).cast("int")).alias("first_week"),
        (F.col("at") - F.col("first")).cast("int").alias("week"),
        "users",
        (F.col("users") / every).alias("share"),
    )
