WITH postings AS (
    SELECT word, file_id, count(*) AS occurrences, row_number() OVER (PARTITION BY word ORDER BY file_id) AS place
    FROM words
    GROUP BY word, file_id
)
SELECT word, ((place - 1) // 1000)::INT AS block_no, count(*)::INT AS file_count,
       string_agg(file_id || ':' || occurrences, ',' ORDER BY file_id) AS postings
FROM postings
GROUP BY ALL
