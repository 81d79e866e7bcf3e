WITH friends AS (
    SELECT DISTINCT a.sender AS login, a.receiver AS friend
    FROM friend_requests a
    JOIN friend_requests b ON b.sender = a.receiver AND b.receiver = a.sender
    WHERE a.sender <> a.receiver
),
candidates AS (
    SELECT a.login, b.login AS candidate, count(*) AS common_friends
    FROM friends a JOIN friends b ON a.friend = b.friend AND a.login <> b.login
    GROUP BY a.login, b.login
    HAVING count(*) >= 2
)
SELECT login,
       row_number() OVER (PARTITION BY login ORDER BY common_friends DESC, candidate) AS pos,
       candidate, common_friends
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM friends f WHERE f.login = c.login AND f.friend = c.candidate)
QUALIFY pos <= 5
