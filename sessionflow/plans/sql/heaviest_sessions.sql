WITH {{events}},
counted AS (
  SELECT sessionId, count(*) AS events, count(DISTINCT userId) AS users FROM ev GROUP BY sessionId
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, sessionId ASC NULLS FIRST) AS INTEGER) AS rank,
  sessionId, events, users
FROM counted ORDER BY events DESC, sessionId ASC NULLS FIRST LIMIT 10
