WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', start_ts)::DATE AS month
    FROM attendance JOIN talks USING (talk_id)
    WHERE status = 'accepted' AND user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, month, date_diff('month', cohort, month)::INTEGER AS months_since, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
