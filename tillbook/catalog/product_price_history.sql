SELECT
    product_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY product_id ORDER BY updated_at) AS valid_to,
    product_price
FROM (
    FROM price_versions
    QUALIFY product_price
        IS DISTINCT FROM lag(product_price) OVER (PARTITION BY product_id ORDER BY updated_at)
)
