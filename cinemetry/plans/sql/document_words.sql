SELECT doc_id, lang, unnest(regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS word
FROM documents
