WITH parsed AS (
    SELECT station, obs_date, high::DOUBLE AS high, low::DOUBLE AS low, [
        CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN [fields[4], fields[6], fields[8], fields[14], regexp_replace(fields[20], '[A-Z]$', ''), fields[21]]
    ] AS numbers
    FROM reports
)
SELECT station, obs_date, high, low,
       nullif(numbers[1], 9999.9) AS mean_temp, nullif(numbers[2], 9999.9) AS dew_point,
       nullif(numbers[3], 9999.9) AS sea_pressure, nullif(numbers[4], 999.9) AS wind_speed,
       nullif(numbers[5], 99.99) AS precipitation, nullif(numbers[6], 999.9) AS snow_depth
FROM parsed
