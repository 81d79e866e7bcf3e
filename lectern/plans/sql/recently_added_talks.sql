SELECT row_number() OVER (ORDER BY register_ts DESC, talk_id) AS pos,
       talk_id AS talk, speaker AS speakerlogin, start_ts AS start_timestamp, title, room,
       register_ts
FROM talks
WHERE status <> 'rejected'
QUALIFY pos <= 100
