-- The five nearest others within 150 km, among the located stations with a station day.
WITH places AS (
    SELECT station, radians(latitude) AS phi, radians(longitude) AS theta
    FROM stations SEMI JOIN station_days USING (station)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT a.station, b.station AS neighbour,
       2 * 6371 * asin(least(1, sqrt(
           sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ^ 2
       ))) AS km
FROM places a JOIN places b ON a.station <> b.station
WHERE km <= 150
QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY km::DECIMAL(18, 9), neighbour) <= 5
