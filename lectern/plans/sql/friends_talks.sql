WITH friends AS (
    SELECT DISTINCT a.sender AS login, a.receiver AS friend
    FROM friend_requests a
    JOIN friend_requests b ON b.sender = a.receiver AND b.receiver = a.sender AND b.seq <> a.seq
)
SELECT login, row_number() OVER (PARTITION BY login ORDER BY start_ts, talk_id) AS pos,
       talk_id AS talk, speaker AS speakerlogin, start_ts AS start_timestamp, title, room
FROM friends JOIN talks ON speaker = friend
WHERE status = 'accepted' AND start_ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-30'
QUALIFY pos <= 10
