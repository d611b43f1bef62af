WITH cohorts AS (
    SELECT user_name, date_trunc('month', min(visit_date))::DATE AS cohort_month FROM visits GROUP BY user_name
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, visit_date)::INT AS months_since,
       count(DISTINCT user_name) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (user_name) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
