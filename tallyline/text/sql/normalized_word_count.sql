-- DuckDB lowers one character at a time, so Unicode's two context rules are spelled out: a capital sigma
-- that ends a word, and the dotted capital I.
WITH bare AS (
    SELECT word AS spelling, regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS core FROM words
)
SELECT lower(replace(regexp_replace(core, '([\p{Lu}\p{Ll}]\pM*)Σ($|[^\pL\pM''.:])', '\1ς\2', 'g'),
                     'İ', 'i' || chr(775))) AS word,
       count(*) AS word_count, count(DISTINCT spelling) AS spelling_count
FROM bare
WHERE core <> ''
GROUP BY ALL
