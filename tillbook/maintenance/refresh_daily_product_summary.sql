SELECT
    sold_at::DATE AS sale_day, product_id,
    count(*) AS row_count, sum(quantity_sold::DOUBLE) AS units
FROM (FROM warehouse UNION ALL BY NAME FROM landing)
WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
GROUP BY ALL
