SELECT CAST(start_ts AS DATE) AS day,
       row_number() OVER (
           PARTITION BY CAST(start_ts AS DATE) ORDER BY room NULLS LAST, start_ts, talk_id
       ) AS pos,
       talk_id AS talk, start_ts AS start_timestamp, title, room
FROM talks
WHERE status = 'accepted'
