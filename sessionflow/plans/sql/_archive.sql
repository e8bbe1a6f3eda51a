arc AS (
  SELECT DISTINCT * FROM event_archive WHERE activityType IS NOT NULL AND "timestamp" IS NOT NULL
),
arc_marked AS (
  SELECT *,
    lag(activityType) OVER (PARTITION BY sessionId ORDER BY "timestamp", seq) AS prev,
    max("timestamp") OVER (PARTITION BY sessionId) AS lastTs,
    row_number() OVER (PARTITION BY sessionId ORDER BY "timestamp", seq) AS pos
  FROM arc
),
arc_iv AS (
  SELECT activityType,
    coalesce(lead("timestamp") OVER (PARTITION BY sessionId ORDER BY pos), lastTs) AS endTime,
    sessionId, "timestamp" AS startTime, userId, pos
  FROM arc_marked WHERE prev IS DISTINCT FROM activityType
),
arc_clock AS (SELECT (max(batchId) + 1) * 5000 AS as_of FROM event_archive),
arc_batch AS (
  SELECT sessionId, batchId, min("timestamp") AS lo, max("timestamp") AS hi,
    bool_or(activityType = 'end') AS ended, first(userId ORDER BY "timestamp", seq) AS userId
  FROM arc GROUP BY sessionId, batchId
),
arc_sess AS (
  SELECT min(lo) AS startTime, sessionId, max(hi) AS endTime,
    CASE WHEN arg_max(ended, batchId) OR (SELECT as_of FROM arc_clock) - max(hi) > 60000
         THEN 'end' ELSE 'active' END AS status,
    first(userId ORDER BY batchId DESC) AS userId
  FROM arc_batch GROUP BY sessionId
)
