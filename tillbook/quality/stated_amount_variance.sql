SELECT
    sale_id, product_id, vendor_id, pull_date,
    sale_amount AS stated_amount,
    product_price::DOUBLE * quantity_sold::DOUBLE AS computed_amount,
    stated_amount - computed_amount AS difference
FROM landing JOIN products USING (product_id)
WHERE isfinite(quantity_sold) AND isfinite(sale_amount)
    AND abs(difference) > 0.01 AND abs(difference) > 0.001 * abs(computed_amount)
