SELECT user_id,
       max(value + 0.0) FILTER (NOT isnan(value)) AS max_value,
       min(value + 0.0) FILTER (NOT isnan(value)) AS min_value
FROM events
GROUP BY user_id
