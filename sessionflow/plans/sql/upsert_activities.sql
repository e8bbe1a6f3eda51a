WITH {{intervals}},
both_sides AS (
  SELECT activityType, endTime, sessionId, startTime, userId, 0 AS side FROM iv
  UNION ALL
  SELECT activityType, endTime, sessionId, startTime, userId, 1 AS side FROM activity_snapshot
),
listed AS (
  SELECT *, row_number() OVER (PARTITION BY sessionId
      ORDER BY startTime, side, endTime, activityType, userId) AS pos
  FROM both_sides
),
swept AS (
  SELECT *, lag(activityType) OVER (PARTITION BY sessionId ORDER BY pos) AS prev
  FROM listed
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
)
SELECT activityType,
  coalesce(lead(firstStart) OVER (PARTITION BY sessionId ORDER BY run_no), lastEnd) AS endTime,
  sessionId, firstStart AS startTime, userId
FROM per_run
