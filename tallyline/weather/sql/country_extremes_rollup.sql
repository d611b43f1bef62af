SELECT ['country_year', 'country', 'year', 'total'][grouping(country, obs_year) + 1] AS grain, country, obs_year,
       count(DISTINCT station) AS station_count, count(*) AS day_count,
       max(greatest(high, low))::DOUBLE AS max_temp, min(least(high, low))::DOUBLE AS min_temp
FROM (SELECT *, year(obs_date)::INT AS obs_year FROM station_days) LEFT JOIN stations USING (station)
GROUP BY CUBE (country, obs_year)
HAVING count(*) > 0
