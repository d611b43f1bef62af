WITH records AS (
    SELECT *, CASE WHEN max_temp NOT IN (999, 99999, -99999) THEN max_temp END AS highest,
           CASE WHEN min_temp NOT IN (999, 99999, -99999) THEN min_temp END AS lowest
    FROM archived_extremes
),
years AS (
    SELECT folder, count(max_temp) + count(min_temp) > count(highest) + count(lowest) AS marked,
           bool_or(lowest > highest) AS inverted,
           count(DISTINCT highest) > 1 OR count(DISTINCT lowest) > 1 AS conflicting
    FROM records
    GROUP BY folder, year
)
SELECT folder, count(*) AS year_count, count(*) FILTER (marked) AS marked_years,
       count(*) FILTER (inverted) AS inverted_years, count(*) FILTER (conflicting) AS conflicting_years
FROM years
GROUP BY folder
