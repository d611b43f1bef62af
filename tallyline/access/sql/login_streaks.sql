WITH days AS (
    SELECT DISTINCT user_name, visit_date,
           visit_date - (dense_rank() OVER (PARTITION BY user_name ORDER BY visit_date))::INT AS streak
    FROM visits
), streaks AS (
    SELECT user_name, count(*) AS length, min(visit_date) AS start,
           min(visit_date) - lag(max(visit_date)) OVER (PARTITION BY user_name ORDER BY streak) - 1 AS absence
    FROM days
    GROUP BY user_name, streak
)
SELECT user_name, sum(length)::INT AS active_days, count(*)::INT AS streak_count, max(length)::INT AS longest_streak,
       first(start ORDER BY length DESC, start) AS streak_start, coalesce(max(absence), 0)::INT AS longest_absence
FROM streaks
GROUP BY user_name
