SELECT row_number() OVER (ORDER BY count(*), user_name) AS pos, user_name, count(*) AS access_count,
       rank() OVER (ORDER BY count(*)) - 1 AS users_below
FROM access_log
GROUP BY user_name
