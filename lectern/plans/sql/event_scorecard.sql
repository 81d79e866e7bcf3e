WITH programme AS (SELECT talk_id, event_id FROM talks WHERE status = 'accepted'),
signed_up AS (SELECT DISTINCT event_id, user_id FROM registrations),
came AS (SELECT DISTINCT event_id, user_id FROM attendance JOIN programme USING (talk_id)),
stayed_away AS (SELECT * FROM signed_up EXCEPT SELECT * FROM came),
walked_in AS (SELECT * FROM came EXCEPT SELECT * FROM signed_up),
grades AS (SELECT event_id, grade FROM ratings JOIN programme USING (talk_id))
SELECT event_id,
       (SELECT count(*) FROM programme x WHERE x.event_id = e.event_id) AS talks,
       (SELECT count(user_id) FROM signed_up x WHERE x.event_id = e.event_id) AS registered,
       (SELECT count(user_id) FROM came x WHERE x.event_id = e.event_id) AS attendees,
       (SELECT count(user_id) FROM stayed_away x WHERE x.event_id = e.event_id) AS no_shows,
       (SELECT count(user_id) FROM walked_in x WHERE x.event_id = e.event_id) AS walk_ins,
       (SELECT avg(grade) FROM grades x WHERE x.event_id = e.event_id) AS avg_grade
FROM conf_events e
