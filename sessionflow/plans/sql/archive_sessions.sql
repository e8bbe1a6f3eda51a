WITH {{archive}}
SELECT startTime, sessionId, endTime, status, userId FROM arc_sess
