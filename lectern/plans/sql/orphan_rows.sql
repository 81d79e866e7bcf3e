WITH to_users (table_name, column_name, missing_key) AS (
    SELECT 'talks', 'speaker', speaker FROM talks
    UNION ALL SELECT 'ratings', 'user_id', user_id FROM ratings
    UNION ALL SELECT 'registrations', 'user_id', user_id FROM registrations
    UNION ALL SELECT 'attendance', 'user_id', user_id FROM attendance
    UNION ALL SELECT 'friend_requests', 'sender', sender FROM friend_requests
    UNION ALL SELECT 'friend_requests', 'receiver', receiver FROM friend_requests
),
to_events (table_name, column_name, missing_key) AS (
    SELECT 'talks', 'event_id', event_id FROM talks
    UNION ALL SELECT 'registrations', 'event_id', event_id FROM registrations
),
to_talks (table_name, column_name, missing_key) AS (
    SELECT 'ratings', 'talk_id', talk_id FROM ratings
    UNION ALL SELECT 'attendance', 'talk_id', talk_id FROM attendance
),
orphans AS (
    SELECT * FROM to_users WHERE missing_key NOT IN (SELECT login FROM users)
    UNION ALL SELECT * FROM to_events WHERE missing_key NOT IN (SELECT event_id FROM conf_events)
    UNION ALL SELECT * FROM to_talks WHERE missing_key NOT IN (SELECT talk_id FROM talks)
)
SELECT table_name, column_name, missing_key, count(*) AS row_count
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY table_name, column_name, missing_key
