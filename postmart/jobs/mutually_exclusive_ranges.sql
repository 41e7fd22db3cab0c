-- Product version ranges that overlap, leave gaps or have no length.
WITH times AS (SELECT DISTINCT product_id, loaded_timestamp FROM product_snapshots),
nx AS (SELECT product_id, loaded_timestamp,
              lead(loaded_timestamp) OVER (PARTITION BY product_id ORDER BY loaded_timestamp) AS nxt FROM times),
r AS (SELECT p.product_id, p.loaded_timestamp AS valid_from,
             coalesce(nx.nxt, TIMESTAMP '2024-07-02 00:00:00') AS valid_to
      FROM product_snapshots p JOIN nx ON p.product_id = nx.product_id AND p.loaded_timestamp = nx.loaded_timestamp),
w AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, valid_to) AS next_from,
             lead(1) OVER (PARTITION BY product_id ORDER BY valid_from, valid_to) IS NULL AS is_last
      FROM r)
SELECT product_id, valid_from, valid_to FROM w
WHERE NOT (coalesce(valid_from < valid_to, false) AND coalesce(valid_to = next_from, is_last, false))
