WITH user_days AS (
    SELECT visit_date, count(*) AS times,
           visit_date - lag(visit_date) OVER (PARTITION BY user_name ORDER BY visit_date) AS gap
    FROM visits
    GROUP BY user_name, visit_date
)
SELECT visit_date, sum(times)::BIGINT AS visit_count, count(*) AS active_users,
       count(*) FILTER (gap IS NULL) AS new_users, count(*) FILTER (gap <= 30) AS continuing_users,
       count(*) FILTER (gap > 30) AS won_back_users
FROM user_days
GROUP BY visit_date
