WITH known AS (
    SELECT *, lead(obs_date) OVER series - obs_date AS distance, lead(temperature) OVER series AS next_temperature
    FROM (
        SELECT station, obs_date, unnest(['high', 'low']) AS measure, unnest([high, low])::DOUBLE AS temperature
        FROM station_days
    )
    WHERE temperature IS NOT NULL
    WINDOW series AS (PARTITION BY station, measure ORDER BY obs_date)
)
SELECT station, obs_date, measure, temperature, false AS filled FROM known
UNION ALL
SELECT station, obs_date + step::INT, measure, temperature + (next_temperature - temperature) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM known WHERE distance <= 8)
