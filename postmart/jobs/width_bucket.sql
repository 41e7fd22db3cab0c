-- Latest direct sales per amount bucket: ten buckets over 0 to 100, underflow 0, overflow 11.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
)
SELECT CAST(CASE WHEN amount IS NULL THEN NULL WHEN amount < 0 THEN 0 WHEN amount >= 100 THEN 11
                 ELSE CAST(floor(amount / 10) AS INTEGER) + 1 END AS INTEGER) AS bucket,
       count(*) AS sales
FROM latest GROUP BY 1
