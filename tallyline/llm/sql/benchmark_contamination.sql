WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS tokens
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
runs AS MATERIALIZED (
    SELECT serial, is_item, id, place, total,
           list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT serial, is_item, id, len(tokens) AS total, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
        FROM texts
    )
),
item_windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item_id, run, len(run) AS size FROM runs WHERE is_item AND len(run) = least(total, 10)
),
document_windows AS (
    SELECT serial, place, run[1:size] AS run FROM runs, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
),
hits AS (
    SELECT serial, item_id, unnest(range(place, place + size)) AS hit FROM document_windows JOIN item_windows USING (run)
)
SELECT id AS doc_id, len(any_value(tokens)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (serial)
WHERE NOT is_item
GROUP BY serial, id
