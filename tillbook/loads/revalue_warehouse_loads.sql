WITH
quotes AS (
    SELECT currency_code, rate_date, exchange_rate AS rate_then
    FROM rate_history WHERE rate IS NOT NULL AND rate_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, rate_date ORDER BY rate DESC, exchange_rate DESC
    ) = 1
),
tried AS (
    SELECT
        l.*,
        coalesce(l.product_price, v.product_price) AS price,
        if(rate_of(exchange_rate) IS NULL, rate_then, exchange_rate) AS rate_text,
        price::DOUBLE * quantity_sold::DOUBLE AS amount,
        amount / rate_of(rate_text) AS usd,
        coalesce(isnan(sale_amount_usd), true) AND isfinite(quantity_sold) AND usd IS NOT NULL
            AS is_mended
    FROM (SELECT *, pull_date + TIME '23:59:59' AS as_of FROM warehouse_loads) l
    ASOF LEFT JOIN price_versions v ON l.product_id = v.product_id AND as_of >= updated_at
    ASOF LEFT JOIN quotes ON sale_currency = currency_code AND as_of >= rate_date
)
SELECT
    sale_id, product_id, quantity_sold, vendor_id, sale_date,
    if(is_mended, amount, sale_amount) AS sale_amount,
    sale_currency, product_name,
    if(is_mended, price, product_price) AS product_price,
    if(is_mended, rate_text, exchange_rate) AS exchange_rate,
    if(is_mended, rounded(usd), sale_amount_usd) AS sale_amount_usd,
    pull_date
FROM tried
