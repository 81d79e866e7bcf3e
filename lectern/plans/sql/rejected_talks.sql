WITH rejected AS (
    SELECT talk_id AS talk, speaker AS speakerlogin, start_ts AS start_timestamp, title
    FROM talks WHERE status = 'rejected'
)
SELECT 'org' AS viewer_role, CAST(NULL AS VARCHAR) AS viewer, * FROM rejected
UNION ALL
SELECT 'usr', speakerlogin, * FROM rejected
WHERE speakerlogin IN (SELECT login FROM users WHERE role = 'usr')
