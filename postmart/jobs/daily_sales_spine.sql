-- Latest direct sales and units per day over 2023-01-01 .. 2024-06-30, zero-filled.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
),
spine AS (SELECT CAST(unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date_day),
s AS (SELECT bought_date, count(*) AS sales, sum(qty) AS units FROM latest GROUP BY 1)
SELECT spine.date_day, CAST(coalesce(s.sales, 0) AS BIGINT) AS sales, CAST(coalesce(s.units, 0) AS BIGINT) AS units
FROM spine LEFT JOIN s ON s.bought_date = spine.date_day
