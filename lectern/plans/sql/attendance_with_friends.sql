WITH friends AS (
    SELECT DISTINCT a.sender AS login, a.receiver AS friend
    FROM friend_requests a
    JOIN friend_requests b ON b.sender = a.receiver AND b.receiver = a.sender
    WHERE a.sender <> a.receiver
),
audience AS (
    SELECT DISTINCT talk_id, user_id
    FROM attendance JOIN talks USING (talk_id)
    WHERE status = 'accepted' AND user_id IS NOT NULL
),
together AS (
    SELECT a.talk_id, login, friend
    FROM friends
    JOIN audience a ON a.user_id = login
    JOIN audience b ON b.user_id = friend AND b.talk_id = a.talk_id
)
SELECT talk_id,
       (SELECT count(*) FROM audience x WHERE x.talk_id = t.talk_id) AS attendees,
       (SELECT count(DISTINCT login) FROM together x WHERE x.talk_id = t.talk_id) AS with_friend,
       (SELECT count(*) FROM together x WHERE x.talk_id = t.talk_id AND login < friend)
           AS friend_pairs
FROM talks t
WHERE status = 'accepted'
