-- Each high and low of a station day, with the sign that makes more extreme values larger.
SELECT station, obs_date, 'high' AS kind, 1 AS sign, high AS strength FROM station_days WHERE high IS NOT NULL
UNION ALL
SELECT station, obs_date, 'low', -1, -low FROM station_days WHERE low IS NOT NULL
