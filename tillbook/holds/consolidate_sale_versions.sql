SELECT
    sale_id,
    first(product_id ORDER BY product_id IS NULL, pull_date DESC, product_id DESC)
        AS product_id,
    first(quantity_sold ORDER BY quantity_sold IS NULL, pull_date DESC, quantity_sold DESC)
        AS quantity_sold,
    first(vendor_id ORDER BY vendor_id IS NULL, pull_date DESC, vendor_id DESC)
        AS vendor_id,
    first(sold_at ORDER BY sold_at IS NULL, pull_date DESC, sold_at DESC)
        AS sale_date,
    first(sale_amount ORDER BY sale_amount IS NULL, pull_date DESC, sale_amount DESC)
        AS sale_amount,
    first(sale_currency ORDER BY sale_currency IS NULL, pull_date DESC, sale_currency DESC)
        AS sale_currency,
    count(*) AS version_rows,
    count(quantity_sold) > 0 AND count(vendor_id) > 0 AS is_complete
FROM (FROM landing UNION ALL BY NAME FROM hold)
WHERE sale_id IS NOT NULL
GROUP BY sale_id
