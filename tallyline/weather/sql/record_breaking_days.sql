WITH readings AS (
    SELECT station, obs_date, unnest(['high', 'low']) AS kind, unnest([high, low]) AS temperature,
           unnest([high, -low]) AS strength, strftime(obs_date, '%m-%d') AS calendar_day
    FROM station_days
)
SELECT station, today.obs_date, kind, today.temperature::DOUBLE AS temperature,
       first(earlier.temperature ORDER BY earlier.strength DESC)::DOUBLE AS previous_record,
       first(year(earlier.obs_date) ORDER BY earlier.strength DESC, earlier.obs_date)::INT AS previous_year
FROM readings today JOIN readings earlier USING (station, kind, calendar_day)
WHERE earlier.obs_date < today.obs_date AND earlier.strength IS NOT NULL
GROUP BY station, today.obs_date, kind, today.temperature, today.strength
HAVING today.strength > max(earlier.strength)
