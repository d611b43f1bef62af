WITH sound AS MATERIALIZED (
    SELECT day.*
    FROM signed_values day
    LEFT JOIN signed_values a ON a.station = day.station AND a.kind = day.kind AND a.obs_date = day.obs_date - 1
    LEFT JOIN signed_values b ON b.station = day.station AND b.kind = day.kind AND b.obs_date = day.obs_date + 1
    WHERE a.strength IS NULL OR b.strength IS NULL
       OR day.strength BETWEEN least(a.strength, b.strength) - 25 AND greatest(a.strength, b.strength) + 25
),
peaks AS (
    SELECT station, kind, month(obs_date) AS peak
    FROM sound
    GROUP BY station, kind, peak
    QUALIFY row_number() OVER (
        PARTITION BY station, kind ORDER BY count(*) >= 10 DESC, sum(strength * 10)::DOUBLE / count(*) DESC, peak DESC
    ) = 1
),
all_years AS (
    SELECT station, kind, sign, year(obs_date) AS obs_year, max(strength)::DOUBLE AS strength,
           count(*) FILTER (abs(month(obs_date) - peak) IN (0, 1, 11)) AS season_days
    FROM sound JOIN peaks USING (station, kind)
    GROUP BY ALL
),
years AS (
    SELECT *, count(*) OVER series AS reported
    FROM all_years
    WINDOW series AS (PARTITION BY station, kind)
    QUALIFY season_days >= 10 AND season_days >= 0.7 * max(season_days) OVER series
),
-- The second L-moment is half the mean difference between two different years.
fits AS (
    SELECT station, kind, sign, count(DISTINCT a.obs_year)::INT AS year_count, max(a.strength) AS strongest,
           max(a.reported)::INT AS reported,
           avg(a.strength) AS mean, avg(abs(a.strength - b.strength)) / 2 / ln(2) AS scale
    FROM years a JOIN years b USING (station, kind, sign)
    WHERE a.obs_year <> b.obs_year
    GROUP BY ALL
)
SELECT station, kind, period_years,
       sign * (mean - scale * (0.5772156649015329 + ln(-ln(1 - 1 / period_years)))) AS temperature,
       sign * strongest AS record, year_count, reported - year_count AS years_set_aside
FROM fits, (VALUES (10), (50), (100)) periods (period_years)
WHERE year_count >= 5
