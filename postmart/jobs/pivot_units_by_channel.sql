-- Units of the latest direct sales per product and channel, 0 when none.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
)
SELECT product_id,
       CAST(sum(CASE WHEN channel_id = 'CH1' THEN qty ELSE 0 END) AS BIGINT) AS units_ch1,
       CAST(sum(CASE WHEN channel_id = 'CH2' THEN qty ELSE 0 END) AS BIGINT) AS units_ch2,
       CAST(sum(CASE WHEN channel_id = 'CH3' THEN qty ELSE 0 END) AS BIGINT) AS units_ch3
FROM latest GROUP BY product_id
