{{records}},
ev AS (
  SELECT json_extract_string(value, '$.userId') AS userId,
         json_extract_string(value, '$.sessionId') AS sessionId,
         json_extract_string(value, '$.activityType') AS activityType,
         CAST(json_extract_string(value, '$.timestamp') AS BIGINT) AS "timestamp",
         topic, kpartition, koffset, ingest_ts,
         epoch_us(ingest_ts) // 5000000 AS batchId
  FROM chk WHERE ok
)
