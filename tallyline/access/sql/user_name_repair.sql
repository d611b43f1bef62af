WITH spellings AS (
    SELECT user_name, count(*) AS lines,
           lower(regexp_replace(user_name, '^[\x00- ]*"*[\x00- ]*|[\x00- ]*"*[\x00- ]*$', '', 'g')) AS account
    FROM access_log
    GROUP BY user_name
)
SELECT account, first(user_name ORDER BY lines DESC, user_name) AS usual_spelling, count(*) AS spelling_count,
       sum(lines)::BIGINT AS access_count, (sum(lines) - max(lines))::BIGINT AS repaired_count
FROM spellings
WHERE account <> ''
GROUP BY account
