SELECT event_id AS event, count(DISTINCT user_id) AS registered
FROM conf_events LEFT JOIN registrations USING (event_id)
GROUP BY event_id
