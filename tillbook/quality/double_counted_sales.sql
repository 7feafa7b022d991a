SELECT
    sale_id,
    count(*) AS complete_rows,
    count(DISTINCT (product_id, quantity_sold, vendor_id, sold_at, sale_amount, sale_currency))
        AS versions,
    count(DISTINCT pull_date) AS dumps,
    min(pull_date) AS first_pull_date,
    max(pull_date) AS last_pull_date
FROM complete WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1
