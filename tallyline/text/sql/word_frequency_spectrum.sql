SELECT word_count, count(*) AS distinct_words, count(*) / sum(count(*)) OVER () AS vocabulary_share,
       sum(word_count) / sum(sum(word_count)) OVER () AS text_share
FROM (SELECT count(*) AS word_count FROM words GROUP BY word)
GROUP BY word_count
