WITH {{intervals}}
SELECT prev AS from_type, activityType AS to_type, count(*) AS transitions
FROM iv WHERE prev IS NOT NULL GROUP BY prev, activityType
