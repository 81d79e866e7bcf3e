SELECT 'users' AS table_name, 'role' AS column_name, login, CAST(NULL AS VARCHAR) AS talk_id,
       role AS bad_value
FROM users WHERE role NOT IN ('usr', 'org')
UNION ALL
SELECT 'talks', 'status', NULL, talk_id, status
FROM talks WHERE status NOT IN ('accepted', 'proposed', 'rejected')
UNION ALL
SELECT 'ratings', 'grade', user_id, talk_id, CAST(grade AS VARCHAR)
FROM ratings WHERE grade < 0 OR grade > 10
