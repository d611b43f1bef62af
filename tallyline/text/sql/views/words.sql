-- One row per occurrence of a word.
SELECT file_id, folder, arrived_at, unnest(regexp_extract_all(raw_line, '[^ \t\n\r\f]+')) AS word
FROM text_lines
