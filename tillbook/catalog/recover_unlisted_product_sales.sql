WITH arrivals AS (
    SELECT product_id, product_price
    FROM updates ANTI JOIN products USING (product_id)
    WHERE product_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY updated_at DESC, product_price DESC
    ) = 1
)
SELECT
    sale_id, product_id, quantity_sold, vendor_id,
    sale_date,
    product_price::DOUBLE * quantity_sold::DOUBLE AS sale_amount,
    sale_currency, product_price, exchange_rate,
    rounded(product_price::DOUBLE * quantity_sold::DOUBLE / rate) AS sale_amount_usd
FROM complete
JOIN arrivals USING (product_id)
JOIN rates ON sale_currency = currency_code
