WITH {{events}},
{{run_cuts}},
runs AS (
  SELECT *, row_number() OVER session AS run, lead(activityType) OVER session AS next_type, lead(pos) OVER session AS next_pos
  FROM iv WINDOW session AS (PARTITION BY sessionId ORDER BY pos)
)
SELECT r.sessionId, r.run, r.activityType, r.next_type, m."timestamp" AS gap_start, r.endTime AS gap_end,
  TRY_CAST(r.endTime::HUGEINT - m."timestamp" AS BIGINT) AS gap_ms
FROM runs r JOIN marked m ON m.sessionId IS NOT DISTINCT FROM r.sessionId AND m.pos = r.next_pos - 1
