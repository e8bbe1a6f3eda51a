WITH {{events}}
SELECT activityType, count(*) AS events,
  count(DISTINCT sessionId) + max(CASE WHEN sessionId IS NULL THEN 1 ELSE 0 END) AS sessions
FROM ev
WHERE activityType <> 'end'
  AND lower(regexp_replace(activityType,
        '^[\t\n\x{0b}\x{0c}\r\x{85}\x{1c}-\x{1f}\p{Z}]+|[\t\n\x{0b}\x{0c}\r\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) = 'end'
GROUP BY activityType
