WITH sold AS (
    SELECT product_id, vendor_id, sold_at, max(quantity_sold) AS quantity
    FROM (FROM landing UNION ALL BY NAME FROM warehouse)
    WHERE quantity_sold > 0 AND isfinite(quantity_sold) AND sold_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    r.* EXCLUDE (sold_at) REPLACE (r.sold_at AS sale_date),
    s.sold_at AS last_sale_date,
    s.quantity AS last_quantity,
    CASE
        WHEN s.quantity IS NULL THEN 'no_sale'
        WHEN -r.quantity_sold > s.quantity THEN 'exceeds_sale'
        ELSE 'matched'
    END AS status
FROM (FROM landing WHERE quantity_sold < 0) r
ASOF LEFT JOIN sold s
    ON r.product_id = s.product_id AND r.vendor_id = s.vendor_id AND r.sold_at >= s.sold_at
