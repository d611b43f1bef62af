-- Log lines with a user and a real, exactly spelled date.
SELECT *, try_cast(access_date AS DATE) AS visit_date
FROM access_log
WHERE user_name <> ''
  AND regexp_full_match(access_date, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
  AND try_cast(access_date AS DATE) IS NOT NULL
