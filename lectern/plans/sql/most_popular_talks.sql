WITH sizes AS (SELECT talk_id, count(DISTINCT user_id) AS attendees FROM attendance GROUP BY 1)
SELECT row_number() OVER (ORDER BY attendees DESC, talk_id) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room, attendees
FROM talks JOIN sizes USING (talk_id)
WHERE status = 'accepted' AND start_ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-30'
QUALIFY pos <= 100
