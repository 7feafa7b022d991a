SELECT
    product_id, product_name, product_price, product_price_currency,
    updated_at AS product_updated_date,
    CASE
        WHEN NOT EXISTS (FROM products p WHERE p.product_id = versions.product_id) THEN 'inserted'
        WHEN is_update THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (FROM products UNION ALL FROM updates) versions
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC, is_update DESC, product_price DESC, product_name DESC,
        product_price_currency DESC
) = 1
