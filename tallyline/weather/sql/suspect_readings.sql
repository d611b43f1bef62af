WITH stuck_starts AS (
    SELECT station, opening.obs_date AS start
    FROM station_days opening JOIN station_days alike USING (station, high, low)
    WHERE alike.obs_date BETWEEN opening.obs_date AND opening.obs_date + 3
    GROUP BY ALL
    HAVING count(*) = 4
), failures AS (
    SELECT station, obs_date, 'inverted' AS failed_check FROM station_days WHERE low > high
    UNION
    SELECT station, start + unnest([0, 1, 2, 3]), 'stuck' FROM stuck_starts
    UNION
    SELECT d.station, d.obs_date, 'spike'
    FROM station_days d
    JOIN station_days b ON b.station = d.station AND b.obs_date = d.obs_date - 1
    JOIN station_days a ON a.station = d.station AND a.obs_date = d.obs_date + 1
    WHERE d.high - b.high > 25 AND d.high - a.high > 25 OR b.high - d.high > 25 AND a.high - d.high > 25
       OR d.low - b.low > 25 AND d.low - a.low > 25 OR b.low - d.low > 25 AND a.low - d.low > 25
)
SELECT station, obs_date, failed_check, high::DOUBLE AS high, low::DOUBLE AS low
FROM failures JOIN station_days USING (station, obs_date)
