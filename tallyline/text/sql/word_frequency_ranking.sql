SELECT row_number() OVER by_count AS pos, word, word_count,
       (sum(word_count) OVER by_count)::BIGINT AS cumulative_count,
       sum(word_count) OVER by_count / sum(word_count) OVER () AS coverage
FROM (SELECT word, count(*) AS word_count FROM words GROUP BY word)
WINDOW by_count AS (ORDER BY word_count DESC, word)
