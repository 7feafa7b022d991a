SELECT
    *,
    amount / (SELECT rate FROM current_rates WHERE currency_code = sale_currency)
        AS usd_as_booked,
    amount / (SELECT rate FROM current_rates WHERE currency_code = product_price_currency)
        AS usd_as_priced
FROM (
    SELECT
        product_price_currency, sale_currency, count(*) AS pair_rows,
        sum(product_price::DOUBLE * quantity_sold::DOUBLE) AS amount
    FROM complete JOIN products USING (product_id)
    WHERE product_price IS NOT NULL AND product_price_currency <> sale_currency
    GROUP BY ALL
)
