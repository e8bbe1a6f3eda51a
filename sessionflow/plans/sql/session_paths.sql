WITH {{intervals}}
SELECT sessionId, list(activityType ORDER BY pos) AS path, count(*) AS runs FROM iv GROUP BY sessionId
