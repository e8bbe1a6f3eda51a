WITH {{events}}
SELECT userId, sessionId, activityType, "timestamp", topic, kpartition, koffset, ingest_ts FROM ev
