SELECT
    sale_id, product_id, quantity_sold, vendor_id, sold_at AS sale_date, sale_amount, sale_currency,
    reason_invalid
FROM unreleased
