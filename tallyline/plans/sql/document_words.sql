SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents
