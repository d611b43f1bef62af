WITH days AS (
    SELECT user_name, count(*) AS times,
           visit_date - (row_number() OVER (PARTITION BY user_name ORDER BY visit_date))::INT AS streak
    FROM visits
    GROUP BY user_name, visit_date
),
users AS (
    SELECT user_name, sum(times)::BIGINT AS visit_count, count(*) AS active_days, max(length) AS longest_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY user_name, streak) AS length FROM days)
    GROUP BY user_name
)
SELECT *, visit_count / sum(visit_count) OVER () AS traffic_share,
       visit_count / active_days >= 5 * avg(visit_count / active_days) OVER () AS heavy,
       longest_streak >= 100 AS tireless
FROM users
QUALIFY heavy OR tireless
