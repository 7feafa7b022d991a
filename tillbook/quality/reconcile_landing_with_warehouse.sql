WITH
landed AS (
    SELECT
        sale_id, count(*) AS n,
        list_sort(list(DISTINCT (product_id, quantity_sold, vendor_id, sale_currency))) AS versions
    FROM complete WHERE sale_id IS NOT NULL GROUP BY sale_id
),
loaded AS (
    SELECT
        sale_id, count(*) AS n,
        list_sort(list(DISTINCT (product_id, quantity_sold, vendor_id, sale_currency))) AS versions
    FROM warehouse WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT
    sale_id,
    coalesce(landed.n, 0) AS landing_rows,
    coalesce(loaded.n, 0) AS warehouse_rows,
    CASE
        WHEN loaded.n IS NULL THEN 'not_loaded'
        WHEN landed.n IS NULL THEN 'warehouse_only'
        WHEN landed.versions IS NOT DISTINCT FROM loaded.versions THEN 'same'
        ELSE 'changed'
    END AS status
FROM landed FULL JOIN loaded USING (sale_id)
