WITH {{events}},
pts AS (SELECT DISTINCT sessionId, "timestamp" FROM ev),
nxt AS (
  SELECT sessionId, "timestamp" AS gap_start,
    lead("timestamp") OVER (PARTITION BY sessionId ORDER BY "timestamp") AS gap_end
  FROM pts
)
SELECT sessionId, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM nxt WHERE gap_end - gap_start > 60000
