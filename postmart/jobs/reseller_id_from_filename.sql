-- Reseller id: digits after the last '_' of the file name, up to the first '.'.
WITH t AS (
    SELECT path, file_name, strpos(file_name, '_') > 0 AS has_sep,
           split_part(regexp_extract(file_name, '_([^_]*)$', 1), '.', 1) AS stem
    FROM feed_listing
)
SELECT path, file_name,
       CASE WHEN has_sep AND regexp_full_match(stem, '[0-9]+') THEN TRY_CAST(stem AS BIGINT) END AS reseller_id
FROM t
