SELECT user_id AS login,
       row_number() OVER (PARTITION BY user_id ORDER BY start_ts, talk_id) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room
FROM registrations JOIN talks USING (event_id)
WHERE user_id IS NOT NULL AND status = 'accepted' AND start_ts >= TIMESTAMP '2025-10-01'
QUALIFY pos <= 10
