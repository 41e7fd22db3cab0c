-- Rows where 'amount > 0 and qty between 1 and 9' is false (NULL is not a violation).
SELECT * FROM txn_snapshots WHERE NOT (amount > 0 AND qty BETWEEN 1 AND 9)
