-- 2024 direct sale rows whose customer id has no customer snapshot.
SELECT transaction_id, customer_id, loaded_timestamp FROM txn_snapshots
WHERE bought_date >= DATE '2024-01-01' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_snapshots WHERE customer_id IS NOT NULL)
