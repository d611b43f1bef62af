WITH ranked AS (
    SELECT folder, count(*) AS times, count(*) OVER (PARTITION BY folder) AS n,
           row_number() OVER (PARTITION BY folder ORDER BY count(*)) AS place
    FROM visits
    GROUP BY folder, user_name
)
SELECT folder, n AS user_count, sum(times)::BIGINT AS visit_count,
       min(times) FILTER (2 * place >= n) AS median_visits,
       sum(times) FILTER (place > n - ceil(n / 100)) / sum(times) AS top_share,
       2 * sum(place * times) / (n * sum(times)) - (n + 1) / n AS gini
FROM ranked
GROUP BY folder, n
