WITH
latest AS (
    FROM complete WHERE sale_id IS NOT NULL
    QUALIFY pull_date = max(pull_date) OVER (PARTITION BY sale_id)
),
corrected AS (
    SELECT DISTINCT
        sale_id, product_id, quantity_sold, vendor_id,
        sale_date,
        product_price::DOUBLE * quantity_sold::DOUBLE AS sale_amount,
        sale_currency, product_name, product_price, exchange_rate,
        rounded(product_price::DOUBLE * quantity_sold::DOUBLE / rate) AS sale_amount_usd
    FROM latest
    JOIN products USING (product_id)
    JOIN rates ON sale_currency = currency_code
)
SELECT * FROM warehouse_sales ANTI JOIN corrected USING (sale_id)
UNION ALL
SELECT * FROM corrected
