WITH pooled AS (
    SELECT station, obs_date, year(obs_date)::INT AS obs_year, unnest([high, low]) AS temperature FROM station_days
), best AS (
    SELECT * FROM (
        SELECT *, 'hottest' AS kind, -temperature AS sort_value FROM pooled
        UNION ALL
        SELECT *, 'coldest', temperature FROM pooled
    )
    WHERE temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY obs_year, kind, station ORDER BY sort_value, obs_date) = 1
)
SELECT obs_year, kind,
       (row_number() OVER (PARTITION BY obs_year, kind ORDER BY sort_value, obs_date, station))::INT AS pos,
       station, station_name, country, temperature::DOUBLE AS temperature, obs_date
FROM best LEFT JOIN stations USING (station)
QUALIFY pos <= 3
