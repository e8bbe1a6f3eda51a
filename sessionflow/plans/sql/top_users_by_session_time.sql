WITH {{sessions}},
per_user AS (
  SELECT userId, sum(endTime - startTime) AS total_ms, count(*) AS sessions
  FROM sess WHERE userId IS NOT NULL GROUP BY userId
)
SELECT CAST(row_number() OVER (ORDER BY total_ms DESC, userId) AS INTEGER) AS rank, userId, total_ms, sessions
FROM per_user ORDER BY total_ms DESC, userId LIMIT 100
