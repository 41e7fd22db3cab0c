-- Forbidden channel ids present.
SELECT DISTINCT channel_id AS value FROM txn_snapshots WHERE channel_id IN ('CH4', 'CH0', 'ch1')
