-- Version key of each customer snapshot row: MD5 of id, e-mail and load time joined by '-'.
SELECT customer_id, email, loaded_timestamp,
       md5(coalesce(customer_id, '') || '-' || coalesce(email, '') || '-'
           || coalesce(strftime(loaded_timestamp, '%Y-%m-%d %H:%M:%S'), '')) AS version_key
FROM customer_snapshots
