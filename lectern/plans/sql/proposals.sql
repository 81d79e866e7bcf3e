SELECT talk_id AS talk, speaker AS speakerlogin, start_ts AS start_timestamp, title
FROM talks
WHERE status = 'proposed'
