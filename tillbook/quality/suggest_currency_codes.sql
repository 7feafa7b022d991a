WITH
codes AS (
    SELECT currency_code AS code FROM rates
    UNION SELECT currency_code FROM rate_history
    UNION SELECT product_price_currency FROM products
),
counts AS (SELECT vendor_id, sale_currency, count(*) AS sale_rows FROM landing GROUP BY ALL),
usual AS (
    SELECT vendor_id, sale_currency AS usual_currency FROM counts WHERE sale_currency IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id ORDER BY sale_rows DESC, sale_currency DESC
    ) = 1
)
SELECT
    vendor_id, sale_currency, sale_rows,
    coalesce(s.code, if(own.code IS NULL, v.code, NULL)) AS suggested_currency,
    CASE
        WHEN s.code IS NOT NULL THEN 'spelling'
        WHEN own.code IS NOT NULL THEN 'rate_missing'
        WHEN v.code IS NOT NULL THEN 'vendor'
    END AS basis
FROM counts
ANTI JOIN rates ON sale_currency = currency_code
LEFT JOIN usual USING (vendor_id)
LEFT JOIN codes own ON own.code = sale_currency
LEFT JOIN codes s ON s.code = nullif(upper(trim(sale_currency, ' ')), sale_currency)
LEFT JOIN codes v ON v.code = usual_currency
