WITH audience AS (
    SELECT DISTINCT talk_id, user_id
    FROM attendance JOIN talks USING (talk_id)
    WHERE status = 'accepted' AND user_id IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY talk_id) AS size FROM audience),
pairs AS (
    SELECT a.talk_id, b.talk_id AS other_talk, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.talk_id <> b.talk_id
    GROUP BY a.talk_id, b.talk_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT talk_id,
       row_number() OVER (PARTITION BY talk_id ORDER BY similarity DESC, other_talk) AS pos,
       other_talk, shared, similarity
FROM pairs
QUALIFY pos <= 5
