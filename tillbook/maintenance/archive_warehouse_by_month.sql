SELECT
    date_trunc('month', sold_at)::DATE AS sale_month,
    count(*) AS row_count,
    count(DISTINCT sale_id) AS sale_ids,
    min(sold_at) AS first_sale,
    max(sold_at) AS last_sale,
    sum(revenue)::DOUBLE AS revenue_usd
FROM warehouse
GROUP BY ALL
