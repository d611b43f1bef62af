WITH calendar AS (
    SELECT folder, unnest(range(first_day, last_day, INTERVAL 1 DAY))::DATE AS visit_date, first_day
    FROM (
        SELECT DISTINCT folder, min(arrived_at::DATE) OVER () AS first_day, max(arrived_at::DATE) OVER () AS last_day
        FROM access_lines
    )
    WHERE folder IS NOT NULL
), judged AS (
    SELECT folder, visit_date, count(user_name) AS visit_count,
           (median(count(user_name)) OVER (
               PARTITION BY folder, dayofweek(visit_date) ORDER BY visit_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
           ))::BIGINT AS baseline
    FROM calendar LEFT JOIN visits USING (folder, visit_date)
    GROUP BY folder, visit_date, first_day
    QUALIFY visit_date >= first_day + 35
)
SELECT *, CASE WHEN visit_count > baseline THEN 'spike' ELSE 'drop' END AS kind
FROM judged
WHERE greatest(visit_count, baseline) >= 3 * least(visit_count, baseline) AND abs(visit_count - baseline) >= 5
