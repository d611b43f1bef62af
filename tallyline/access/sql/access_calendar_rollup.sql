WITH periods AS (
    SELECT folder, user_name, unnest(['week', 'month', 'year', 'total']) AS grain,
           unnest([date_trunc('week', visit_date), date_trunc('month', visit_date),
                   date_trunc('year', visit_date), NULL])::DATE AS period_start
    FROM visits
)
SELECT grain, period_start, grouping(folder) = 1 AS all_sites, folder,
       count(*) AS visit_count, count(DISTINCT user_name) AS user_count
FROM periods
GROUP BY GROUPING SETS ((grain, period_start, folder), (grain, period_start))
