-- NULL, repeated and off-list channel ids.
WITH c AS (SELECT channel_id AS value, count(*) AS n FROM channel_snapshots GROUP BY 1)
SELECT 'not_null' AS constraint_name, CAST(NULL AS VARCHAR) AS value, n FROM c WHERE value IS NULL
UNION ALL SELECT 'unique', value, n FROM c WHERE value IS NOT NULL AND n > 1
UNION ALL SELECT 'accepted_values', value, n FROM c WHERE value IS NOT NULL AND value NOT IN ('CH1', 'CH2')
