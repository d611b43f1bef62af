SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY word_count DESC, word))::INT AS pos,
       word, word_count,
       word_count / sum(word_count) OVER (PARTITION BY folder) AS folder_share,
       sum(word_count) OVER (PARTITION BY word) / sum(word_count) OVER () AS corpus_share
FROM (SELECT folder, word, count(*) AS word_count FROM words GROUP BY ALL)
QUALIFY pos <= 20
