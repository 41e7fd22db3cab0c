-- Rows and units per (channel_id, product_id) over all landed direct sale rows.
SELECT channel_id, product_id, count(*) AS rows, CAST(sum(qty) AS BIGINT) AS units
FROM txn_snapshots GROUP BY 1, 2
