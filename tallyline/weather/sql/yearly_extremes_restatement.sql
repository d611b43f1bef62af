WITH versions AS (
    SELECT station, obs_date,
           first([high, low] ORDER BY arrived_at, file_id, line_no) AS earliest,
           last([high, low] ORDER BY arrived_at, file_id, line_no) AS latest
    FROM reports
    GROUP BY station, obs_date
)
SELECT station, year(obs_date)::INT AS obs_year, count(*) FILTER (earliest IS DISTINCT FROM latest) AS corrected_days,
       max(list_max(earliest))::DOUBLE AS first_max, min(list_min(earliest))::DOUBLE AS first_min,
       max(list_max(latest))::DOUBLE AS current_max, min(list_min(latest))::DOUBLE AS current_min
FROM versions
GROUP BY station, obs_year
HAVING corrected_days > 0
