WITH means AS (SELECT talk_id, avg(grade) AS avg_grade FROM ratings GROUP BY talk_id)
SELECT row_number() OVER (ORDER BY avg_grade DESC NULLS FIRST, talk_id) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room, avg_grade
FROM talks JOIN means USING (talk_id)
WHERE status = 'accepted' AND start_ts BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-09-30'
