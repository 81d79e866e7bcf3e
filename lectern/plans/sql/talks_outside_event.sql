SELECT talk_id, event_id, start_ts, begin_ts, end_ts
FROM talks JOIN conf_events USING (event_id)
WHERE start_ts NOT BETWEEN begin_ts AND end_ts
