SELECT own.station, own.obs_date, own.high::DOUBLE AS high, count(other.high)::INT AS neighbour_count,
       median((other.high * 10)::INT) / 10 AS neighbour_median
FROM station_days own
JOIN neighbours USING (station)
JOIN station_days other ON other.station = neighbour AND other.obs_date = own.obs_date
GROUP BY own.station, own.obs_date, own.high
HAVING neighbour_count >= 2 AND abs((own.high * 10)::INT - median((other.high * 10)::INT)) > 150
