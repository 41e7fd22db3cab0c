-- Slug of each distinct product name.
WITH n AS (SELECT DISTINCT name FROM product_snapshots),
s AS (SELECT name, regexp_replace(regexp_replace(lower(name), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS s FROM n)
SELECT name, coalesce(CASE WHEN regexp_matches(s, '^[0-9]') THEN '_' || s ELSE s END, '') AS slug FROM s
