WITH {{events}},
{{clock}},
eu AS (SELECT * FROM ev WHERE topic = 'user-activity-eu'),
new_batch AS (
  SELECT sessionId, batchId, min("timestamp") AS lo, max("timestamp") AS hi,
    bool_or(activityType = 'end') AS ended,
    first(userId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS userId
  FROM eu GROUP BY sessionId, batchId
),
new_sess AS (
  SELECT sessionId, min(lo) AS lo, max(hi) AS hi, arg_max(ended, batchId) AS ended,
    first(userId ORDER BY batchId DESC) AS userId
  FROM new_batch GROUP BY sessionId
),
old AS (
  SELECT sessionId,
    least(startTime, list_min(list_transform(activityDurationList, lambda x: x.startTime))) AS lo,
    greatest(endTime, list_max(list_transform(activityDurationList, lambda x: x.endTime))) AS hi,
    status = 'end' AS ended, userId
  FROM timeline_state
),
header AS (
  SELECT coalesce(n.sessionId, o.sessionId) AS sessionId,
    least(coalesce(n.lo, o.lo), coalesce(o.lo, n.lo)) AS startTime,
    greatest(coalesce(n.hi, o.hi), coalesce(o.hi, n.hi)) AS endTime,
    CASE WHEN n.lo IS NOT NULL THEN n.ended ELSE o.ended END AS ended,
    CASE WHEN n.lo IS NOT NULL THEN n.userId ELSE o.userId END AS userId
  FROM new_sess n FULL OUTER JOIN old o ON n.sessionId IS NOT DISTINCT FROM o.sessionId
),
eu_marked AS (
  SELECT *,
    lag(activityType) OVER (PARTITION BY sessionId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS prev,
    max("timestamp") OVER (PARTITION BY sessionId) AS lastTs,
    row_number() OVER (PARTITION BY sessionId ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS pos
  FROM eu
),
new_runs AS (
  SELECT activityType,
    coalesce(lead("timestamp") OVER (PARTITION BY sessionId ORDER BY pos), lastTs) AS endTime,
    sessionId, "timestamp" AS startTime, userId
  FROM eu_marked WHERE prev IS DISTINCT FROM activityType
),
old_items AS (
  SELECT a.activityType, a.endTime, a.sessionId, a.startTime, a.userId
  FROM (SELECT unnest(activityDurationList) AS a FROM timeline_state)
),
both_sides AS (
  SELECT *, 0 AS side FROM new_runs
  UNION ALL
  SELECT *, 1 AS side FROM old_items
),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY sessionId
      ORDER BY startTime, side, endTime, activityType, userId) AS pos
  FROM both_sides
),
swept AS (
  SELECT *, lag(activityType) OVER (PARTITION BY sessionId ORDER BY pos) AS prev FROM listed
),
runs AS (
  SELECT *, sum(CASE WHEN prev IS DISTINCT FROM activityType THEN 1 ELSE 0 END)
    OVER (PARTITION BY sessionId ORDER BY pos) AS run_no
  FROM swept
),
per_run AS (
  SELECT sessionId, run_no, first(activityType ORDER BY pos) AS activityType,
    first(userId ORDER BY pos) AS userId, first(endTime ORDER BY pos DESC) AS lastEnd,
    first(startTime ORDER BY pos) AS firstStart
  FROM runs GROUP BY sessionId, run_no
),
merged AS (
  SELECT sessionId, run_no, activityType,
    coalesce(lead(firstStart) OVER (PARTITION BY sessionId ORDER BY run_no), lastEnd) AS endTime,
    firstStart AS startTime, userId
  FROM per_run
),
lists AS (
  SELECT sessionId,
    list({'activityType': activityType, 'endTime': endTime, 'sessionId': sessionId,
          'startTime': startTime, 'userId': userId} ORDER BY run_no) AS activityDurationList
  FROM merged GROUP BY sessionId
)
SELECT h.startTime, h.sessionId, h.endTime,
  CASE WHEN h.ended OR (SELECT as_of FROM clock) - h.endTime > 60000 THEN 'end' ELSE 'active' END AS status,
  h.userId, l.activityDurationList
FROM header h LEFT JOIN lists l ON h.sessionId IS NOT DISTINCT FROM l.sessionId
