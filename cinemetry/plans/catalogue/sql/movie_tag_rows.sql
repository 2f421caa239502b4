SELECT row_id, list_name, piece_no::INTEGER AS piece_no, tag
FROM (UNPIVOT movies ON genres, countries, directors INTO NAME list_name VALUE entries),
     unnest(string_split(entries, '/')) WITH ORDINALITY AS pieces(tag, piece_no)
WHERE tag <> ''
