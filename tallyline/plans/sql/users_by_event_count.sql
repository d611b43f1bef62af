SELECT row_number() OVER (ORDER BY count(*), user_id NULLS LAST) AS pos, user_id, count(*) AS row_count
FROM events
GROUP BY user_id
