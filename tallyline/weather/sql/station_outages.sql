WITH gaps AS (
    SELECT station, obs_date + 1 AS start_date,
           lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) - 1 AS end_date
    FROM station_days
    WHERE high IS NOT NULL OR low IS NOT NULL
)
SELECT *, (end_date - start_date + 1)::INT AS day_count,
       (SELECT count(*) FROM station_days d
        WHERE d.station = gaps.station AND obs_date BETWEEN start_date AND end_date)::INT AS empty_days
FROM gaps
WHERE end_date - start_date >= 2
