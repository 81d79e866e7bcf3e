WITH judged_users AS (
    SELECT login, CASE WHEN role NOT IN ('usr', 'org') THEN 'bad_value' END AS refusal FROM users
),
logins AS (SELECT login FROM judged_users WHERE refusal IS NULL),
judged_talks AS (
    SELECT talk_id, CASE
        WHEN status NOT IN ('accepted', 'proposed', 'rejected') THEN 'bad_value'
        WHEN speaker NOT IN (FROM logins) THEN 'missing_parent'
        WHEN event_id IS NOT NULL AND begin_ts IS NULL THEN 'missing_parent'
        WHEN start_ts NOT BETWEEN begin_ts AND end_ts THEN 'outside_event'
    END AS refusal
    FROM talks LEFT JOIN conf_events USING (event_id)
),
talk_ids AS (SELECT talk_id FROM judged_talks WHERE refusal IS NULL),
judged (table_name, refusal) AS (
    SELECT 'users', refusal FROM judged_users
    UNION ALL SELECT 'conf_events', NULL FROM conf_events
    UNION ALL SELECT 'talks', refusal FROM judged_talks
    UNION ALL
    SELECT 'ratings', CASE
        WHEN grade NOT BETWEEN 0 AND 10 THEN 'bad_value'
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM logins) THEN 'missing_parent'
        WHEN talk_id IS NOT NULL AND talk_id NOT IN (FROM talk_ids) THEN 'missing_parent'
    END FROM ratings
    UNION ALL
    SELECT 'attendance', CASE
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM logins) THEN 'missing_parent'
        WHEN talk_id IS NOT NULL AND talk_id NOT IN (FROM talk_ids) THEN 'missing_parent'
    END FROM attendance
    UNION ALL
    SELECT 'registrations', CASE
        WHEN user_id IS NOT NULL AND user_id NOT IN (FROM logins) THEN 'missing_parent'
        WHEN event_id IS NOT NULL AND begin_ts IS NULL THEN 'missing_parent'
    END FROM registrations LEFT JOIN conf_events USING (event_id)
    UNION ALL
    SELECT 'friend_requests', CASE
        WHEN sender NOT IN (FROM logins) OR receiver NOT IN (FROM logins) THEN 'missing_parent'
    END FROM friend_requests
)
SELECT table_name, coalesce(refusal, 'loaded') AS outcome, count(*) AS row_count
FROM judged
GROUP BY table_name, refusal
