-- Day and month boundaries from each sale's date (latest version) to its first load.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
),
f AS (SELECT transaction_id, min(loaded_timestamp) AS first_loaded FROM txn_snapshots
      WHERE loaded_timestamp IS NOT NULL GROUP BY 1)
SELECT l.transaction_id, l.bought_date, f.first_loaded,
       CAST(date_diff('day', l.bought_date, CAST(f.first_loaded AS DATE)) AS BIGINT) AS days,
       CAST((year(f.first_loaded) * 12 + month(f.first_loaded)) - (year(l.bought_date) * 12 + month(l.bought_date))
            AS BIGINT) AS months
FROM latest l JOIN f ON f.transaction_id = l.transaction_id
