WITH cells AS (
    SELECT year(month_start)::INT AS obs_year, least(floor(latitude / 5), 17) * 5 + 2.5 AS centre,
           (floor(longitude / 5) + 36) % 72 AS slot, avg(mean_temp - normal_temp) AS value
    FROM station_months JOIN stations USING (station)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT obs_year, count(*) AS cell_count, sum(value * cos(radians(centre))) / sum(cos(radians(centre))) AS anomaly
FROM cells
GROUP BY obs_year
