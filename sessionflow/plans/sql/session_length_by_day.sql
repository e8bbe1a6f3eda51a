WITH {{sessions}}
SELECT CAST(epoch_ms(startTime) AS DATE) AS day,
  count(*) AS sessions, sum(endTime - startTime) AS total_ms, min(endTime - startTime) AS min_ms,
  max(endTime - startTime) AS max_ms, sum(endTime - startTime) / count(*) AS avg_ms
FROM sess GROUP BY day
