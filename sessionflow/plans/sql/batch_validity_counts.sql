WITH {{records}}
SELECT epoch_us(ingest_ts) // 5000000 AS batchId,
  count(*) FILTER (WHERE ok) AS valid, count(*) FILTER (WHERE NOT ok) AS dropped
FROM chk GROUP BY 1
