WITH months AS (
    SELECT
        product_id, sale_currency, date_trunc('month', sold_at)::DATE AS sale_month,
        sum(quantity_sold::DOUBLE) AS units, sum(sale_amount) AS amount, sum(sale_amount_usd) AS usd
    FROM warehouse
    WHERE isfinite(quantity_sold) AND isfinite(sale_amount) AND isfinite(sale_amount_usd)
        AND quantity_sold > 0 AND sale_amount > 0 AND sale_amount_usd > 0
    GROUP BY ALL
)
SELECT
    product_id, sale_currency, now.sale_month,
    now.units / earlier.units AS volume_factor,
    (now.amount / now.units) / (earlier.amount / earlier.units) AS price_factor,
    (now.usd / now.amount) / (earlier.usd / earlier.amount) AS rate_factor,
    now.usd / earlier.usd AS revenue_factor
FROM months now JOIN months earlier USING (product_id, sale_currency)
WHERE earlier.sale_month + INTERVAL 1 MONTH = now.sale_month
