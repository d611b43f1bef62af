SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count
FROM (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station ORDER BY obs_date))::INT AS spell
    FROM rain_days
    WHERE inches < 0.04
)
GROUP BY station, spell
HAVING count(*) >= 10
