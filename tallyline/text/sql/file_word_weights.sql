SELECT file_id, word, word_count, count(*) OVER (PARTITION BY word) AS file_count,
       word_count / sum(word_count) OVER (PARTITION BY file_id)
           * ln((SELECT count(DISTINCT file_id) FROM words) / file_count) AS weight
FROM (SELECT file_id, word, count(*) AS word_count FROM words GROUP BY ALL)
