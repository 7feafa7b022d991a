WITH daily AS (
    SELECT vendor_id, sold_at::DATE AS sale_day, sum(revenue) AS usd FROM warehouse GROUP BY ALL
)
SELECT
    d.vendor_id, d.sale_day, d.usd::DOUBLE AS revenue_usd,
    sum(e.usd) FILTER (e.sale_day >= d.sale_day - 6)::DOUBLE AS revenue_7d,
    sum(e.usd) FILTER (e.sale_day >= date_trunc('month', d.sale_day))::DOUBLE AS revenue_mtd
FROM daily d JOIN daily e ON e.vendor_id = d.vendor_id AND e.sale_day <= d.sale_day
GROUP BY d.vendor_id, d.sale_day, d.usd
