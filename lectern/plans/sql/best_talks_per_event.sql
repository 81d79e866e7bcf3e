WITH counted AS (
    SELECT * FROM ratings r
    WHERE EXISTS (SELECT 1 FROM attendance a WHERE a.user_id = r.user_id AND a.talk_id = r.talk_id)
       OR EXISTS (SELECT 1 FROM users u WHERE u.login = r.user_id AND u.role = 'org')
),
means AS (
    SELECT talk_id, avg(grade) AS avg_grade, count(*) AS grades
    FROM counted WHERE grade IS NOT NULL GROUP BY talk_id
)
SELECT event_id,
       row_number() OVER (PARTITION BY event_id ORDER BY avg_grade DESC, talk_id) AS pos,
       talk_id, title, speaker, avg_grade, grades,
       (SELECT count(DISTINCT user_id) FROM attendance a WHERE a.talk_id = t.talk_id) AS attendees
FROM talks t JOIN means USING (talk_id)
WHERE status = 'accepted' AND event_id IS NOT NULL
QUALIFY pos <= 3
