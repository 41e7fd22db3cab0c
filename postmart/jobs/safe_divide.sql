-- Web share of each staged product's latest direct units.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
), staged AS (
    SELECT p.product_id, p.name, p.city, p.price, c.id AS geography_key, p.loaded_timestamp
    FROM product_snapshots p JOIN cities c ON p.city = c.cityname
    QUALIFY row_number() OVER (
        PARTITION BY p.product_id
        ORDER BY p.loaded_timestamp DESC NULLS LAST, p.name DESC NULLS LAST, p.city DESC NULLS LAST,
                 p.price DESC NULLS LAST, c.id DESC NULLS LAST) = 1
),
s AS (
    SELECT product_id, sum(CASE WHEN channel_id = 'CH2' THEN qty ELSE 0 END) AS web_units, sum(qty) AS all_units
    FROM latest GROUP BY 1
)
SELECT p.product_id, CAST(coalesce(s.web_units, 0) AS BIGINT) AS web_units,
       CAST(coalesce(s.all_units, 0) AS BIGINT) AS all_units,
       CASE WHEN coalesce(s.all_units, 0) = 0 THEN NULL
            ELSE CAST(coalesce(s.web_units, 0) AS DOUBLE) / s.all_units END AS web_share
FROM staged p LEFT JOIN s ON s.product_id = p.product_id
