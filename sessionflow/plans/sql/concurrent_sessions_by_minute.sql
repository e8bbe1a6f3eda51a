WITH {{sessions}},
mins AS (
  SELECT unnest(generate_series(startTime // 60000, endTime // 60000)) AS m FROM sess
)
SELECT make_timestamp(m * 60000 * 1000) AS minute, count(*) AS open_sessions FROM mins GROUP BY m
