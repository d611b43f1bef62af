SELECT keywords.folder AS search,
       (row_number() OVER (PARTITION BY search ORDER BY count(DISTINCT word) DESC, count(*) DESC, file_id))::INT AS pos,
       file_id, count(DISTINCT word) AS matched_words, count(*) AS occurrences
FROM keywords JOIN words USING (word)
GROUP BY keywords.folder, file_id
QUALIFY row_number() OVER (PARTITION BY search ORDER BY matched_words DESC, occurrences DESC, file_id) <= 10
