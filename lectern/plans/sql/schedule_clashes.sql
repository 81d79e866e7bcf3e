WITH programme AS (SELECT * FROM talks WHERE status = 'accepted'),
pairs AS (
    SELECT 'room' AS kind, a.talk_id, start_ts, b.talk_id AS other
    FROM programme a JOIN programme b USING (start_ts, event_id, room)
    UNION ALL
    SELECT 'speaker', a.talk_id, start_ts, b.talk_id
    FROM programme a JOIN programme b USING (start_ts, speaker)
)
SELECT kind, talk_id, start_ts, count(*) AS group_size, min(other) AS first_talk
FROM pairs
GROUP BY kind, talk_id, start_ts
HAVING count(*) > 1
