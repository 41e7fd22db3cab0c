-- Path of each page URL, without leading slash and query string.
WITH s AS (SELECT page_id, replace(replace(url, 'http://', ''), 'https://', '') AS u FROM pages)
SELECT page_id,
       CASE WHEN u IS NULL THEN NULL
            WHEN strpos(u, '/') > 0 THEN split_part(substr(u, strpos(u, '/') + 1), '?', 1)
            WHEN strpos(u, '?') > 0 THEN ''
            ELSE u END AS url_path
FROM s
