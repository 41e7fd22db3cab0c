-- Reseller snapshots as (field_name, value) rows.
SELECT reseller_id, loaded_timestamp, 'reseller_name' AS field_name, reseller_name AS value FROM reseller_snapshots
UNION ALL
SELECT reseller_id, loaded_timestamp, 'commission_pct', CAST(commission_pct AS VARCHAR) FROM reseller_snapshots
