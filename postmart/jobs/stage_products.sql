-- Latest product version among those whose city is in the lookup (exact name).
WITH staged AS (
    SELECT p.product_id, p.name, p.city, p.price, c.id AS geography_key, p.loaded_timestamp
    FROM product_snapshots p JOIN cities c ON p.city = c.cityname
    QUALIFY row_number() OVER (
        PARTITION BY p.product_id
        ORDER BY p.loaded_timestamp DESC NULLS LAST, p.name DESC NULLS LAST, p.city DESC NULLS LAST,
                 p.price DESC NULLS LAST, c.id DESC NULLS LAST) = 1
)
SELECT product_id, name, city, price, geography_key, loaded_timestamp FROM staged
