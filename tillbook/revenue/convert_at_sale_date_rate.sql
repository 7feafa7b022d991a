SELECT
    sale_id, sold_at AS sale_date, sale_currency, sale_amount, sale_amount_usd AS booked_usd,
    rate, rate_date, rounded(sale_amount / rate) AS restated_usd
FROM warehouse
ASOF LEFT JOIN (
    SELECT currency_code, rate_date, max(rate) AS rate
    FROM rate_history WHERE rate IS NOT NULL AND rate_date IS NOT NULL
    GROUP BY ALL
) ON sale_currency = currency_code AND sold_at >= rate_date
