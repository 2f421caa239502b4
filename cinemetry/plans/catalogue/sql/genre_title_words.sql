SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word)::INTEGER AS place,
       word,
       count(*) AS occurrences
FROM ${tagged_movies},
     unnest(genre_list) AS listed(genre),
     unnest(regexp_extract_all(title, '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS words(word)
GROUP BY genre, word
QUALIFY place <= 10
