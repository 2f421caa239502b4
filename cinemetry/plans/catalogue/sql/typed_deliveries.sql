SELECT record_id,
       fields[1] AS title,
       CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN try_cast(fields[2] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(fields[3], '[+-]?[0-9]+(\.[0-9]+)?')
           THEN try_cast(fields[3] AS DOUBLE) END AS rating_score,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS BIGINT) END AS rating_count,
       fields[5] AS genres,
       fields[6] AS countries,
       fields[7] AS directors
FROM ${delivery_fields}
