WITH s AS (
  SELECT DISTINCT sessionId, least(startTime, endTime) AS s_start, greatest(startTime, endTime) AS s_end
  FROM session_snapshot
),
a AS (SELECT sessionId, min(startTime) AS a_start, max(endTime) AS a_end FROM activity_snapshot GROUP BY sessionId)
SELECT CASE WHEN s.s_start IS NOT NULL THEN s.sessionId ELSE a.sessionId END AS sessionId,
  s.s_start, s.s_end, a.a_start, a.a_end
FROM s FULL OUTER JOIN a ON s.sessionId IS NOT DISTINCT FROM a.sessionId
WHERE s.s_start IS NULL OR a.a_start IS NULL OR s.s_start <> a.a_start OR s.s_end <> a.a_end
