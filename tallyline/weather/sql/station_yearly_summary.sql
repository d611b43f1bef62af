SELECT station, year(obs_date)::INT AS obs_year, count(*)::INT AS day_count,
       max(warmer)::DOUBLE AS max_temp,
       first(obs_date ORDER BY warmer DESC, obs_date) FILTER (warmer IS NOT NULL) AS max_date,
       min(colder)::DOUBLE AS min_temp,
       first(obs_date ORDER BY colder, obs_date) FILTER (colder IS NOT NULL) AS min_date,
       (count(*) FILTER (low < 32))::INT AS frost_days, (count(*) FILTER (high >= 90))::INT AS hot_days,
       sum(greatest(130 - high - low, 0))::DOUBLE / 2 AS heating_degree_days,
       sum(greatest(high + low - 130, 0))::DOUBLE / 2 AS cooling_degree_days
FROM (SELECT *, greatest(high, low) AS warmer, least(high, low) AS colder FROM station_days)
GROUP BY station, obs_year
