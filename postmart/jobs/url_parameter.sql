-- Raw utm_source value of each page URL.
SELECT page_id, nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source FROM pages
