SELECT station, date_trunc('month', obs_date)::DATE AS month_start, count(*)::INT AS measured_days,
       (count(*) FILTER (inches >= 0.04))::INT AS wet_days, sum(inches) AS total_inches, max(inches) AS max_inches
FROM rain_days
GROUP BY ALL
