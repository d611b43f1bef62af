SELECT user_id, event_type, count(*) AS row_count FROM events GROUP BY ALL
