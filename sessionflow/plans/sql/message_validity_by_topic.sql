WITH per_record AS (
  SELECT topic, kpartition, koffset, count(*) AS copies, any_value(value) AS value
  FROM event_messages GROUP BY topic, kpartition, koffset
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
  FROM per_record
)
SELECT topic, count(*) AS records,
  count(*) FILTER (WHERE ok) AS valid,
  count(*) FILTER (WHERE NOT ok AND value IS NOT NULL) AS invalid,
  count(*) FILTER (WHERE value IS NULL) AS tombstones,
  sum(copies) - count(*) AS repeated_copies
FROM chk GROUP BY topic
