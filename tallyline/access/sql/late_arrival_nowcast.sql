WITH aged AS MATERIALIZED (
    SELECT {'folder': folder} AS site, arrived_at::DATE - visit_date AS delay,
           (SELECT max(arrived_at)::DATE FROM access_lines) - visit_date AS age
    FROM visits
),
levels AS MATERIALIZED (
    SELECT site, age - 7 * week AS age, count(*) FILTER (week > 0) AS level, count(*) FILTER (week = 0) AS visit_count
    FROM aged, range(9) weeks (week)
    GROUP BY ALL
),
-- Every settled day as it looked at each earlier age.
past AS (
    SELECT at_age, level, count(*) FILTER (delay <= at_age) AS arrived, count(*) FILTER (delay > at_age) AS late
    FROM levels LEFT JOIN aged USING (site, age), range(42) ages (at_age)
    WHERE age >= 42
    GROUP BY site, age, at_age, level
),
rates AS (
    SELECT at_age AS age, if(arrived > 0, 0, length(bin(level))) AS peers,
           sum(late) / sum(if(arrived > 0, arrived, level)) AS rate
    FROM past
    WHERE arrived > 0 OR level > 0
    GROUP BY ALL
),
recent AS (
    SELECT site, age, coalesce(visit_count, 0) AS arrived, coalesce(level, 0) AS usual,
           if(arrived > 0, 0, length(bin(usual))) AS peers
    FROM (SELECT * FROM (SELECT DISTINCT site FROM aged), range(42) ages (age)) LEFT JOIN levels USING (site, age)
),
estimates AS (
    SELECT *, arrived + coalesce(rate, 0) * if(arrived > 0, arrived, usual) AS expected_count
    FROM recent LEFT JOIN rates USING (age, peers)
)
SELECT site.folder AS folder, (SELECT max(arrived_at)::DATE FROM access_lines) - age::INT AS visit_date,
       arrived AS visit_count, arrived / nullif(expected_count, 0) AS completeness, expected_count
FROM estimates
