FROM (
    SELECT
        sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount, sale_currency,
        pull_date,
        CASE
            WHEN NOT EXISTS (FROM products p WHERE p.product_id = paired.product_id)
                THEN 'unknown_product'
            WHEN NOT EXISTS (FROM rates WHERE currency_code = sale_currency)
                THEN 'unknown_currency'
        END AS drop_reason
    FROM paired WHERE is_valid
)
WHERE drop_reason IS NOT NULL
