WITH occurrences AS (
    SELECT unnest(line[:-2]) AS first_word, unnest(line[2:]) AS second_word
    FROM (SELECT regexp_extract_all(raw_line, '[^ \t\n\r\f]+') AS line FROM text_lines)
    WHERE len(line) >= 2
)
SELECT first_word, second_word, pair_count,
       log2(pair_count * sum(pair_count) OVER ()
            / (sum(pair_count) OVER (PARTITION BY first_word) * sum(pair_count) OVER (PARTITION BY second_word))) AS pmi
FROM (SELECT first_word, second_word, count(*) AS pair_count FROM occurrences GROUP BY ALL)
QUALIFY pair_count >= 5
