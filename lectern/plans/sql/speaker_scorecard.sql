WITH given AS (SELECT talk_id, speaker FROM talks WHERE status = 'accepted'),
counted AS (
    SELECT * FROM ratings r
    WHERE EXISTS (SELECT 1 FROM attendance a WHERE a.user_id = r.user_id AND a.talk_id = r.talk_id)
       OR EXISTS (SELECT 1 FROM users u WHERE u.login = r.user_id AND u.role = 'org')
),
grades AS (SELECT speaker, grade FROM counted JOIN given USING (talk_id)),
listeners AS (
    SELECT speaker, user_id, count(DISTINCT talk_id) AS heard
    FROM attendance JOIN given USING (talk_id)
    WHERE user_id IS NOT NULL
    GROUP BY speaker, user_id
)
SELECT speaker,
       count(*) FILTER (status = 'accepted') AS accepted,
       count(*) FILTER (status = 'proposed') AS proposed,
       count(*) FILTER (status = 'rejected') AS rejected,
       (SELECT count(*) FROM listeners x WHERE x.speaker = t.speaker) AS audience,
       (SELECT count(*) FROM listeners x WHERE x.speaker = t.speaker AND heard > 1)
           AS repeat_audience,
       (SELECT avg(grade) FROM grades x WHERE x.speaker = t.speaker) AS avg_grade
FROM talks t
GROUP BY speaker
