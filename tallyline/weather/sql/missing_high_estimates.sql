WITH highs AS (
    SELECT station, obs_date, date_trunc('month', obs_date) AS month, high::DOUBLE AS high
    FROM station_days
    WHERE high IS NOT NULL
),
offsets AS (
    SELECT own.station, neighbour, own.month, median(own.high - other.high) AS difference
    FROM highs own
    JOIN neighbours USING (station)
    JOIN highs other ON other.station = neighbour AND other.obs_date = own.obs_date
    GROUP BY ALL
    HAVING count(*) >= 5
),
lifetimes AS (
    SELECT station, date_trunc('month', min(obs_date)) AS opened, date_trunc('month', max(obs_date)) AS closed
    FROM station_days
    GROUP BY ALL
),
gaps AS (
    SELECT lifetimes.station, neighbour, obs_date, month, high
    FROM lifetimes
    JOIN neighbours USING (station)
    JOIN highs other ON other.station = neighbour AND month BETWEEN opened AND closed
    WHERE NOT EXISTS (FROM highs own WHERE own.station = lifetimes.station AND own.obs_date = other.obs_date)
),
guesses AS (
    SELECT station, neighbour, obs_date, high,
           arg_max(difference, offsets.month) FILTER (offsets.month <= gaps.month) AS earlier,
           arg_min(difference, offsets.month) FILTER (offsets.month >= gaps.month) AS later
    FROM gaps JOIN offsets USING (station, neighbour)
    GROUP BY ALL
)
SELECT station, obs_date, avg(high + coalesce((earlier + later) / 2, earlier, later)) AS estimated_high,
       count(*)::INT AS neighbour_count
FROM guesses
GROUP BY ALL
