-- The twenty words that each named folder overuses most.
WITH counts AS (
    SELECT folder, word, count(*) AS word_count, sum(word_count) OVER (PARTITION BY word) AS everywhere,
           everywhere::DOUBLE * sum(word_count) OVER (PARTITION BY folder) / sum(word_count) OVER () AS expected_count
    FROM words
    WHERE folder IS NOT NULL
    GROUP BY folder, word
),
scored AS (
    SELECT *, nullif(everywhere - word_count, 0) AS elsewhere,
           2 * (word_count * ln(word_count / expected_count)
                + coalesce(elsewhere * ln(elsewhere / (everywhere - expected_count)), 0)) AS keyness
    FROM counts
    WHERE word_count > expected_count
)
SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY keyness DESC, word))::INT AS pos,
       word, word_count, expected_count, keyness
FROM scored
QUALIFY pos <= 20
