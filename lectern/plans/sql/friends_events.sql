WITH friends AS (
    SELECT DISTINCT a.sender AS login, a.receiver AS friend
    FROM friend_requests a
    JOIN friend_requests b ON b.sender = a.receiver AND b.receiver = a.sender AND b.seq <> a.seq
)
SELECT login, event_id AS event, friend AS friendlogin
FROM friends JOIN registrations ON user_id = friend
WHERE event_id IS NOT NULL
