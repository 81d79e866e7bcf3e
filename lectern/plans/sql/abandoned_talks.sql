WITH missing AS (
    SELECT t.talk_id, count(DISTINCT r.user_id) AS people
    FROM talks t JOIN registrations r USING (event_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM attendance a WHERE a.user_id = r.user_id AND a.talk_id = t.talk_id
    )
    GROUP BY t.talk_id
)
SELECT row_number() OVER (ORDER BY coalesce(people, 0) DESC, talk_id) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room, coalesce(people, 0) AS number
FROM talks LEFT JOIN missing USING (talk_id)
WHERE status = 'accepted'
QUALIFY pos <= 100
