WITH ranked AS (
    SELECT
        date_trunc('month', sold_at)::DATE AS sale_month,
        row_number() OVER (PARTITION BY sale_month ORDER BY sum(revenue) DESC, product_id)
            AS revenue_rank,
        product_id,
        count(*) AS row_count,
        sum(revenue)::DOUBLE AS revenue_usd
    FROM warehouse WHERE product_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY sale_month, product_id
)
SELECT now.*, earlier.revenue_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.product_id = now.product_id
    AND earlier.sale_month + INTERVAL 1 MONTH = now.sale_month
WHERE now.revenue_rank <= 10
