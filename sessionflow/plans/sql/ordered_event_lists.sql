WITH {{events}}
SELECT sessionId,
  list({'timestamp': "timestamp", 'activityType': activityType, 'userId': userId, 'ingest_ts': ingest_ts}
       ORDER BY "timestamp", ingest_ts, topic, kpartition, koffset) AS events
FROM ev GROUP BY sessionId
