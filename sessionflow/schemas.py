"""Record layouts shared by every job.

The camelCase names are the wire and table contract of the activity
tracker; keep them.  Times are epoch milliseconds (``bigint``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message log as read from the broker (or its file dump).
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("koffset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Identity of one message record; redelivered copies share it.
RECORD_KEY = ["topic", "kpartition", "koffset"]

# A parsed activity event.
EVENT = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("activityType", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Historical archive rows: events plus delivery sequence and micro-batch.
ARCHIVE = T.StructType(
    EVENT.fields
    + [T.StructField("seq", T.LongType()), T.StructField("batchId", T.LongType())]
)

# The ``sessions`` table, in its stored column order.
SESSION = T.StructType(
    [
        T.StructField("startTime", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("endTime", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION.fields]

# The ``sessionevents`` table, in its stored column order.
ACTIVITY = T.StructType(
    [
        T.StructField("activityType", T.StringType()),
        T.StructField("endTime", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("startTime", T.LongType()),
        T.StructField("userId", T.StringType()),
    ]
)
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

# Per-session saved state: the session row plus its ordered interval list.
TIMELINE = T.StructType(
    SESSION.fields + [T.StructField("activityDurationList", T.ArrayType(ACTIVITY))]
)
TIMELINE_COLUMNS = [f.name for f in TIMELINE.fields]
