WITH missing AS (
    SELECT t.talk_id, count(DISTINCT r.user_id) AS people
    FROM talks t JOIN registrations r USING (event_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM attendance a WHERE a.user_id = r.user_id AND a.talk_id = t.talk_id
    )
    GROUP BY t.talk_id
)
SELECT talk_id AS talk, event_id AS event, coalesce(people, 0) AS absent
FROM talks LEFT JOIN missing USING (talk_id)
