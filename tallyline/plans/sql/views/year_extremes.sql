-- Each year's extremes of the pooled cut readings.
SELECT year, max(nullif(reading, 999)) AS max_temp, min(nullif(reading, 999)) AS min_temp,
       count(*) FILTER (reading <> 999) AS reading_count, count(*) FILTER (reading = 999) AS missing_count
FROM (SELECT year, unnest([tmax, tmin]) AS reading FROM cut_readings)
GROUP BY year
