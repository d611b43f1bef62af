WITH pooled AS (
    SELECT year(obs_date)::INT AS obs_year, unnest([high, low]) AS exact,
           left(unnest(fields[18:19]), 3)::DOUBLE::DECIMAL(9, 1) AS cut
    FROM reports
)
SELECT obs_year, max(exact)::DOUBLE AS exact_max, min(exact)::DOUBLE AS exact_min,
       max(cut)::DOUBLE AS cut_max, min(cut)::DOUBLE AS cut_min, count(*) AS reading_count,
       count(*) FILTER (exact <> cut) AS changed_count, max(abs(exact - cut))::DOUBLE AS largest_error
FROM pooled
WHERE exact IS NOT NULL
GROUP BY obs_year
