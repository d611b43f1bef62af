-- The station days with a measured precipitation.
SELECT station, obs_date, try_cast(regexp_replace(fields[20], '[A-Z]$', '') AS DOUBLE) AS inches
FROM station_days
WHERE regexp_full_match(fields[20], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[A-Z]?')
  AND isfinite(inches) AND inches <> 99.99
