SELECT
    sale_id, product_id, quantity_sold, vendor_id, sold_at AS sale_date, sale_amount, sale_currency,
    pull_date, landing.sale_date IS NOT NULL AND sold_at IS NULL AS date_unreadable
FROM landing
