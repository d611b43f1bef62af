WITH lives AS (
    SELECT year(min(visit_date))::INT AS cohort_year, ((max(visit_date) - min(visit_date)) // 7)::INT AS weeks,
           (max(max(arrived_at)) OVER ())::DATE - max(visit_date) > 30 AS ended
    FROM visits
    GROUP BY user_name
),
steps AS (
    SELECT cohort_year, weeks, (sum(count(*)) OVER (PARTITION BY cohort_year ORDER BY weeks DESC))::BIGINT AS at_risk,
           count(*) FILTER (ended) AS lost
    FROM lives
    GROUP BY cohort_year, weeks
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY cohort_year ORDER BY weeks) AS survival FROM steps
