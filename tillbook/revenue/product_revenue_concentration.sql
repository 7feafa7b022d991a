SELECT
    product_id,
    usd::DOUBLE AS revenue_usd,
    row_number() OVER best_first AS revenue_rank,
    (sum(usd) OVER best_first)::DOUBLE AS running_usd,
    running_usd / nullif(sum(usd) OVER (), 0)::DOUBLE AS running_share
FROM (SELECT product_id, sum(revenue) AS usd FROM warehouse GROUP BY product_id)
WHERE product_id IS NOT NULL
WINDOW best_first AS (ORDER BY usd DESC, product_id)
