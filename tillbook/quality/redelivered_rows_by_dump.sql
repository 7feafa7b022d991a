SELECT pull_date, first_pull_date, count(*) AS distinct_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY pull_date) AS dump_share
FROM (
    SELECT
        pull_date,
        min(pull_date) OVER (
            PARTITION BY
                sale_id, product_id, quantity_sold, vendor_id, sold_at, sale_amount, sale_currency
        ) AS first_pull_date
    FROM (SELECT DISTINCT * EXCLUDE (sale_date) FROM landing)
)
GROUP BY pull_date, first_pull_date
