SELECT *, sale_rows * (reference_rows - 1) AS extra_rows
FROM (
    SELECT
        'product_list' AS source, product_id AS key_value, count(*) AS reference_rows,
        count(*) - count(product_price) AS unusable_rows,
        (SELECT count(*) FROM landing l WHERE l.product_id = p.product_id) AS sale_rows
    FROM products p GROUP BY product_id
    UNION ALL
    SELECT
        'usd_rates', currency_code, count(*), count(*) - count(rate),
        (SELECT count(*) FROM landing WHERE sale_currency = currency_code)
    FROM rates GROUP BY currency_code
)
WHERE key_value IS NULL OR reference_rows > 1 OR unusable_rows > 0
