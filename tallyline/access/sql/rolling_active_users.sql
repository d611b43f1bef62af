SELECT visit_date,
       count(DISTINCT user_name) FILTER (seen = visit_date) AS users_1d,
       count(DISTINCT user_name) FILTER (seen > visit_date - 7) AS users_7d,
       count(DISTINCT user_name) AS users_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT visit_date FROM visits)
JOIN (SELECT DISTINCT user_name, visit_date AS seen FROM visits) ON seen BETWEEN visit_date - 29 AND visit_date
GROUP BY visit_date
