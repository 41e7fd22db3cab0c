-- Load months whose share of snapshots with an e-mail is outside [0.97, 1].
SELECT strftime(loaded_timestamp, '%Y-%m') AS load_month,
       CAST(count(email) AS DOUBLE) / count(*) AS not_null_proportion
FROM customer_snapshots GROUP BY 1
HAVING CAST(count(email) AS DOUBLE) / count(*) < 0.97 OR CAST(count(email) AS DOUBLE) / count(*) > 1
