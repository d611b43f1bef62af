WITH logged AS (SELECT access_date, count(*) AS lines FROM access_log GROUP BY ALL),
     reported AS (SELECT access_date, sum(access_count) AS amount FROM daily_counts GROUP BY ALL)
SELECT access_date, coalesce(lines, 0) AS log_count, try_cast(coalesce(amount, 0) AS BIGINT) AS reported_count,
       try_cast(reported_count::HUGEINT + log_count AS BIGINT) AS total_count
FROM logged FULL JOIN reported USING (access_date)
