SELECT user_id AS login, talk_id AS talk, start_ts AS start_timestamp, title, room
FROM attendance JOIN talks USING (talk_id)
WHERE user_id IS NOT NULL AND status = 'accepted'
