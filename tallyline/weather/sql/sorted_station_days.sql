SELECT row_number() OVER (ORDER BY high DESC NULLS LAST, low NULLS LAST, station, obs_date) AS pos,
       station, obs_date, high::DOUBLE AS high, low::DOUBLE AS low
FROM station_days
