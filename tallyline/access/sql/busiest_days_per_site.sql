SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY sum(times) DESC, visit_date))::INT AS pos,
       visit_date, sum(times)::BIGINT AS visit_count, count(*) AS user_count,
       first(user_name ORDER BY times DESC, user_name) AS top_user, max(times) AS top_user_visits
FROM (SELECT folder, visit_date, user_name, count(*) AS times FROM visits GROUP BY ALL)
GROUP BY folder, visit_date
QUALIFY pos <= 10
