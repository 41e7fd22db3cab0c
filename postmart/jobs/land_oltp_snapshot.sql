-- The current OLTP table (latest version per sale) stamped with the load time.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
)
SELECT transaction_id, customer_id, product_id, amount, qty, channel_id, bought_date,
       TIMESTAMP '2024-07-02 02:00:00' AS loaded_timestamp
FROM latest
