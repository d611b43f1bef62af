WITH parts AS (
    SELECT access_date, regexp_replace(access_date, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '(19|20)\d\d-\d\d?-\d\d?') THEN try_strptime(bare, '%Y-%m-%d')
                WHEN regexp_full_match(bare, '(19|20)\d\d/\d\d?/\d\d?') THEN try_strptime(bare, '%Y/%m/%d')
                WHEN regexp_full_match(bare, '(19|20)\d{6}') THEN try_strptime(bare, '%Y%m%d')
           END::DATE AS visit_date
    FROM access_log
)
SELECT visit_date, count(*) AS access_count, count(*) FILTER (access_date <> visit_date::VARCHAR) AS repaired_count
FROM parts
GROUP BY visit_date
