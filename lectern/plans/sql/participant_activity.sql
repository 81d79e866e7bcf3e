WITH programme AS (SELECT * FROM talks WHERE status = 'accepted'),
friends AS (
    SELECT DISTINCT a.sender AS login, a.receiver AS friend
    FROM friend_requests a
    JOIN friend_requests b ON b.sender = a.receiver AND b.receiver = a.sender AND b.seq <> a.seq
),
attended AS (SELECT DISTINCT user_id, talk_id FROM attendance JOIN programme USING (talk_id)),
missed AS (
    SELECT user_id, talk_id FROM registrations JOIN programme USING (event_id)
    WHERE start_ts < TIMESTAMP '2025-10-01'
    EXCEPT
    SELECT user_id, talk_id FROM attended
)
SELECT login, role,
       (SELECT count(DISTINCT event_id) FROM registrations WHERE user_id = u.login)
           AS events_registered,
       (SELECT count(*) FROM attended WHERE user_id = u.login) AS talks_attended,
       (SELECT count(*) FROM missed WHERE user_id = u.login) AS talks_missed,
       (SELECT count(grade) FROM ratings WHERE user_id = u.login) AS grades_given,
       (SELECT count(*) FROM friends f WHERE f.login = u.login) AS friends
FROM users u
