-- Host of each page URL.
SELECT page_id,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                             '/', 1), '?', 1) AS url_host
FROM pages
