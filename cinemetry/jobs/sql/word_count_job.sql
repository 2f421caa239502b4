SELECT word, count(*) AS occurrences
FROM text_lines, unnest(regexp_extract_all(ltrim(line_text, chr(65279)), '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS words(word)
GROUP BY word
