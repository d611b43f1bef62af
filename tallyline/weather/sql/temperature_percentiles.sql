WITH years AS (
    SELECT obs_year, list(reading ORDER BY reading) AS readings, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct
    FROM (SELECT year(obs_date)::INT AS obs_year, unnest([high, low]) AS reading FROM reports)
    WHERE reading IS NOT NULL
    GROUP BY obs_year
)
SELECT obs_year, pct, len(readings) AS reading_count, readings[(len(readings) * pct + 99) // 100]::DOUBLE AS temperature
FROM years
