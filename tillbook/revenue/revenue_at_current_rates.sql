SELECT
    date_trunc('month', sold_at)::DATE AS sale_month, sale_currency,
    count(*) AS row_count,
    sum(sale_amount_usd) AS booked_usd,
    any_value(rate) AS current_rate,
    sum(sale_amount) / any_value(rate) AS current_usd
FROM warehouse LEFT JOIN current_rates ON sale_currency = currency_code
WHERE isfinite(sale_amount) AND isfinite(sale_amount_usd)
GROUP BY ALL
