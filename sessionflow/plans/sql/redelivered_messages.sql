SELECT topic, kpartition, koffset, count(*) AS copies
FROM event_messages GROUP BY topic, kpartition, koffset HAVING count(*) > 1
