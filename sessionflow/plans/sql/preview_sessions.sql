SELECT * FROM session_snapshot ORDER BY sessionId ASC NULLS FIRST LIMIT 20
