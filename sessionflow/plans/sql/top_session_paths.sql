WITH {{intervals}},
paths AS (SELECT sessionId, list(activityType ORDER BY pos) AS path FROM iv GROUP BY sessionId),
counted AS (SELECT path, count(*) AS sessions FROM paths GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path, sessions
FROM counted ORDER BY sessions DESC, path LIMIT 20
