SELECT sender AS user1, receiver AS user2, seq AS completed_seq
FROM friend_requests a
WHERE EXISTS (
    SELECT 1 FROM friend_requests b
    WHERE b.sender = a.receiver AND b.receiver = a.sender AND b.seq < a.seq
)
QUALIFY seq = min(seq) OVER (PARTITION BY least(sender, receiver), greatest(sender, receiver))
