WITH thresholds AS (
    SELECT station, list(high ORDER BY high)[(count(*) * 9 + 9) // 10] AS threshold
    FROM station_days
    WHERE high IS NOT NULL
    GROUP BY station
), hot AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station ORDER BY obs_date))::INT AS wave
    FROM station_days JOIN thresholds USING (station)
    WHERE high > threshold
)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count,
       max(high)::DOUBLE AS peak_temp, threshold::DOUBLE AS threshold
FROM hot
GROUP BY station, wave, threshold
HAVING count(*) >= 3
