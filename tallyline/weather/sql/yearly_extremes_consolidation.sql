WITH pooled AS (
    SELECT year, unnest([tmax, tmin]) AS reading FROM cut_readings
    UNION ALL
    SELECT year, unnest([max_temp, min_temp]) FROM archived_extremes
)
SELECT year, max(usable) AS max_temp, min(usable) AS min_temp, count(usable) AS reading_count
FROM (SELECT year, CASE WHEN reading NOT IN (999, 99999, -99999) THEN reading END AS usable FROM pooled)
GROUP BY year
