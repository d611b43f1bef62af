-- Each station's monthly mean of daily midpoints, and its normal for the calendar month.
SELECT *, avg(mean_temp) OVER (PARTITION BY station, month(month_start)) AS normal_temp
FROM (
    SELECT station, date_trunc('month', obs_date)::DATE AS month_start,
           count(*)::INT AS day_count, avg(high + low) / 2 AS mean_temp
    FROM station_days
    WHERE high IS NOT NULL AND low IS NOT NULL
    GROUP BY ALL
)
