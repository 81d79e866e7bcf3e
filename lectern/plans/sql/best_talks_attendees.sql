WITH counted AS (
    SELECT * FROM ratings r
    WHERE EXISTS (SELECT 1 FROM attendance a WHERE a.user_id = r.user_id AND a.talk_id = r.talk_id)
       OR EXISTS (SELECT 1 FROM users u WHERE u.login = r.user_id AND u.role = 'org')
),
means AS (SELECT talk_id, avg(grade) AS avg_grade FROM counted GROUP BY talk_id)
SELECT row_number() OVER (ORDER BY avg_grade DESC NULLS FIRST, talk_id) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room, avg_grade
FROM talks JOIN means USING (talk_id)
WHERE status = 'accepted' AND start_ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-30'
