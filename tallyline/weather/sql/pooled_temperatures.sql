SELECT station, obs_date, unnest([high, low])::DOUBLE AS reading FROM station_days
