SELECT
    sale_id, product_id, vendor_id, pull_date, quantity_sold, median_quantity,
    median(abs(quantity_sold::DOUBLE - median_quantity)) OVER (PARTITION BY product_id)
        AS deviation
FROM (
    SELECT *, median(quantity_sold::DOUBLE) OVER (PARTITION BY product_id) AS median_quantity
    FROM landing WHERE product_id IS NOT NULL AND isfinite(quantity_sold) AND quantity_sold > 0
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 10
)
QUALIFY quantity_sold::DOUBLE > median_quantity + 10 * greatest(deviation, 1)
