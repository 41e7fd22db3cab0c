-- Product numbers 1..N (N the largest PA<n>) that no latest direct sale uses.
WITH latest AS (
    SELECT * FROM txn_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_timestamp DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
                 amount DESC NULLS LAST, qty DESC NULLS LAST, channel_id DESC NULLS LAST,
                 bought_date DESC NULLS LAST) = 1
),
bound AS (SELECT max(CAST(substr(product_id, 3) AS BIGINT)) AS n FROM product_snapshots
          WHERE regexp_full_match(product_id, 'PA[0-9]+')),
series AS (SELECT CAST(unnest(range(1, n + 1)) AS BIGINT) AS generated_number FROM bound),
used AS (SELECT DISTINCT product_id FROM latest)
SELECT generated_number FROM series
WHERE NOT EXISTS (SELECT 1 FROM used WHERE used.product_id = 'PA' || series.generated_number)
