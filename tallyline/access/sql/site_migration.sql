WITH homes AS (
    SELECT user_name, date_trunc('month', visit_date)::DATE AS month_start, folder
    FROM visits
    WHERE folder IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY user_name, month_start ORDER BY count(*) DESC, folder) = 1
)
SELECT this.month_start, prior.folder AS from_folder, this.folder AS to_folder, count(*) AS user_count
FROM homes this
JOIN homes prior ON prior.user_name = this.user_name AND prior.month_start = this.month_start - INTERVAL 1 MONTH
GROUP BY ALL
