WITH
progress AS (
    SELECT DISTINCT
        sale_id, pull_date,
        count(quantity_sold) OVER so_far > 0 AS has_quantity,
        count(vendor_id) OVER so_far > 0 AS has_vendor
    FROM landing WHERE sale_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY sale_id ORDER BY pull_date)
),
sales AS (
    SELECT
        sale_id,
        min(pull_date) AS first_pull_date,
        arg_min(has_quantity, pull_date) AS had_quantity,
        min(pull_date) FILTER (has_quantity AND has_vendor) AS repaired_on,
        count(*) FILTER (NOT (has_quantity AND has_vendor)) AS incomplete_days
    FROM progress
    GROUP BY sale_id
)
SELECT
    sale_id, first_pull_date,
    if(had_quantity, 'Vendor ID Missing', 'Quantity Sold Missing') AS first_reason,
    repaired_on,
    (coalesce(repaired_on, (SELECT max(pull_date) FROM landing)) - first_pull_date)::INTEGER
        AS days_waiting,
    incomplete_days + (repaired_on IS NOT NULL)::INTEGER AS deliveries
FROM sales WHERE incomplete_days > 0
