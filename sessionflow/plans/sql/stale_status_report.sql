WITH clock AS (SELECT max(greatest(startTime, endTime)) AS as_of FROM session_snapshot),
judged AS (
  SELECT sessionId, status AS stored_status,
    CASE WHEN status = 'end' OR (SELECT as_of FROM clock) - greatest(startTime, endTime) > 60000
         THEN 'end' ELSE 'active' END AS current_status,
    greatest(startTime, endTime) AS lastEventTime,
    (SELECT as_of FROM clock) - greatest(startTime, endTime) AS idle_ms
  FROM session_snapshot
)
SELECT * FROM judged WHERE stored_status <> current_status
