-- Distinct sale numbers whose predecessor is not the number minus one.
WITH d AS (SELECT DISTINCT transaction_id FROM txn_snapshots),
w AS (SELECT transaction_id, lag(transaction_id) OVER (ORDER BY transaction_id) AS prev FROM d)
SELECT transaction_id, prev AS previous_transaction_id FROM w WHERE prev IS NOT NULL AND transaction_id <> prev + 1
