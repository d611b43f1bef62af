SELECT station, count(*)::INT AS month_count,
       min(year(month_start))::INT AS first_year, max(year(month_start))::INT AS last_year,
       10 * regr_slope(mean_temp - normal_temp, year(month_start) + (month(month_start) - 1) / 12) AS trend_per_decade
FROM station_months
GROUP BY station
HAVING count(*) >= 12
