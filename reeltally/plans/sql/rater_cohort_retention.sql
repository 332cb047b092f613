WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month
    FROM valid WHERE rated_at IS NOT NULL
),
spans AS (SELECT user_id, min(month) AS cohort_month, max(month) AS latest FROM active GROUP BY ALL),
cells AS (
    SELECT cohort_month, month, count(*) AS n_active FROM active JOIN spans USING (user_id)
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS n_cohort, n_active, count(*) FILTER (latest >= month) AS n_remaining,
       n_active / count(*) AS retention
FROM cells JOIN spans USING (cohort_month)
GROUP BY cohort_month, month, n_active
