SELECT array_to_string(line[start : start + length - 1], ' ') AS phrase, length, count(*) AS phrase_count
FROM (
    SELECT line, generate_subscripts(line, 1) AS start
    FROM (SELECT regexp_extract_all(raw_line, '[^ \t\n\r\f]+') AS line FROM text_lines)
), (VALUES (3), (4), (5), (6)) lengths (length)
WHERE start + length - 1 <= len(line)
GROUP BY ALL
HAVING phrase_count >= 5
