-- (transaction_id, loaded_timestamp) pairs landed more than once.
SELECT transaction_id, loaded_timestamp, count(*) AS n FROM txn_snapshots GROUP BY 1, 2 HAVING count(*) > 1
