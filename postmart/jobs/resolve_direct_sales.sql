-- Latest direct sales matched to staged products and channels and to known customers.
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
channels AS (
    SELECT * FROM channel_snapshots
    QUALIFY row_number() OVER (PARTITION BY channel_id
                               ORDER BY loaded_timestamp DESC NULLS LAST, channel_name DESC NULLS LAST) = 1
), customers AS (SELECT DISTINCT customer_id FROM customer_snapshots)
SELECT CAST(l.transaction_id AS VARCHAR) AS transaction_id, CAST(-1 AS BIGINT) AS sales_agent_key,
       md5('0-' || l.customer_id) AS customer_key, l.product_id AS product_key, l.channel_id AS channel_key,
       CAST(year(l.bought_date) * 10000 + month(l.bought_date) * 100 + day(l.bought_date) AS INTEGER) AS bought_date_key,
       p.geography_key, l.amount AS total_amount, l.qty, p.price,
       CAST(NULL AS DECIMAL(5,4)) AS commission_pct, CAST(NULL AS DECIMAL(18,2)) AS commission_paid
FROM latest l
JOIN staged p ON l.product_id = p.product_id
JOIN channels c ON l.channel_id = c.channel_id
JOIN customers k ON l.customer_id = k.customer_id
