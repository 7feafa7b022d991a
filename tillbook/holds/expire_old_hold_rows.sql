SELECT
    sale_id, product_id, quantity_sold, vendor_id, sold_at AS sale_date, sale_amount, sale_currency,
    reason_invalid,
    CASE
        WHEN if(sale_id IS NULL, sold_at, max(sold_at) OVER (PARTITION BY sale_id))
                < (SELECT max(pull_date) - 90 FROM landing)
            AND NOT EXISTS (FROM landing WHERE landing.sale_id = hold.sale_id)
        THEN 'expired' ELSE 'kept'
    END AS status
FROM hold
