SELECT
    sale_id, s.product_id, quantity_sold, vendor_id, sold_at AS sale_date,
    product_price::DOUBLE * quantity_sold::DOUBLE AS sale_amount,
    sale_currency, product_price, updated_at AS price_date
FROM complete s
ASOF LEFT JOIN price_versions v ON s.product_id = v.product_id AND sold_at >= updated_at
