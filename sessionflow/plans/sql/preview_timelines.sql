SELECT * FROM timeline_state ORDER BY sessionId ASC NULLS FIRST LIMIT 10
