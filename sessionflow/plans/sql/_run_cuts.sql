marked AS (
  SELECT *,
    lag(activityType) OVER (PARTITION BY sessionId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS prev,
    max("timestamp") OVER (PARTITION BY sessionId) AS lastTs,
    row_number() OVER (PARTITION BY sessionId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS pos
  FROM ev
),
iv AS (
  SELECT activityType,
    coalesce(lead("timestamp") OVER (PARTITION BY sessionId ORDER BY pos), lastTs) AS endTime,
    sessionId, "timestamp" AS startTime, userId, prev, pos
  FROM marked WHERE prev IS DISTINCT FROM activityType
)
