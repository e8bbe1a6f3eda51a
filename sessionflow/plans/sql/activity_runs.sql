WITH {{archive}},
numbered AS (
  SELECT *, sum(CASE WHEN prev IS DISTINCT FROM activityType THEN 1 ELSE 0 END)
    OVER (PARTITION BY sessionId ORDER BY pos) AS run_no
  FROM arc_marked
)
SELECT first(activityType ORDER BY pos) AS activityType, max("timestamp") AS endTime, sessionId,
  min("timestamp") AS startTime, first(userId ORDER BY pos) AS userId, count(*) AS events
FROM numbered GROUP BY sessionId, run_no
