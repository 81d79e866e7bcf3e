SELECT seq, sender, receiver
FROM friend_requests a
WHERE NOT EXISTS (
    SELECT 1 FROM friend_requests b
    WHERE b.sender = a.receiver AND b.receiver = a.sender AND b.seq <> a.seq
)
