rec AS (
  SELECT topic, kpartition, koffset, any_value(value) AS value, min(ingest_ts) AS ingest_ts
  FROM event_messages
  WHERE topic IN ('user-activity', 'user-activity-eu')
  GROUP BY topic, kpartition, koffset
),
chk AS (
  SELECT *,
    CASE WHEN coalesce(json_valid(value), false) THEN
      json_type(value) = 'OBJECT'
      AND coalesce(json_type(value, '$.activityType') = 'VARCHAR', false)
      AND coalesce(json_type(value, '$.timestamp') IN ('UBIGINT', 'BIGINT'), false)
      AND try_cast(json_extract_string(value, '$.timestamp') AS BIGINT) IS NOT NULL
      AND coalesce(json_type(value, '$.userId') IN ('VARCHAR', 'NULL'), true)
      AND coalesce(json_type(value, '$.sessionId') IN ('VARCHAR', 'NULL'), true)
    ELSE false END AS ok
  FROM rec
)
