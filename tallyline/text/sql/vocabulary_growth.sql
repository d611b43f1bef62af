WITH dated AS (
    SELECT word, arrived_at::DATE AS arrival_date, min(arrived_at::DATE) OVER (PARTITION BY word) AS first_date
    FROM words
), days AS (
    SELECT arrival_date, count(*) AS word_count, count(DISTINCT word) AS distinct_words,
           count(DISTINCT word) FILTER (first_date = arrival_date) AS new_words
    FROM dated
    GROUP BY arrival_date
)
SELECT *, (sum(new_words) OVER (ORDER BY arrival_date))::BIGINT AS vocabulary_size FROM days
