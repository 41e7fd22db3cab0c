-- Channel, product and reseller snapshots unioned by column name with their source.
SELECT 'channel_snapshots' AS source_relation, channel_id, channel_name, loaded_timestamp,
       CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS city,
       CAST(NULL AS DECIMAL(18,2)) AS price, CAST(NULL AS BIGINT) AS reseller_id,
       CAST(NULL AS VARCHAR) AS reseller_name, CAST(NULL AS DECIMAL(5,4)) AS commission_pct
FROM channel_snapshots
UNION ALL
SELECT 'product_snapshots', NULL, NULL, loaded_timestamp, product_id, name, city, price, NULL, NULL, NULL
FROM product_snapshots
UNION ALL
SELECT 'reseller_snapshots', NULL, NULL, loaded_timestamp, NULL, NULL, NULL, NULL, reseller_id, reseller_name,
       commission_pct
FROM reseller_snapshots
