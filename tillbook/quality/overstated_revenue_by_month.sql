WITH numbered AS (
    SELECT
        date_trunc('month', sold_at)::DATE AS sale_month,
        revenue,
        row_number() OVER (
            PARTITION BY
                sale_id, product_id, quantity_sold, vendor_id, sale_date, sale_amount,
                sale_currency, product_name, product_price, exchange_rate, sale_amount_usd
        ) > 1 AS is_copy,
        sale_id
    FROM warehouse
),
judged AS (
    SELECT
        *,
        NOT is_copy AND sale_id IS NOT NULL AND row_number() OVER (
            PARTITION BY sale_id, is_copy ORDER BY revenue DESC, sale_month DESC
        ) > 1 AS is_surplus
    FROM numbered
)
SELECT
    sale_month,
    count(*) AS row_count,
    count(*) FILTER (is_copy) AS copy_rows,
    count(*) FILTER (is_surplus) AS surplus_rows,
    sum(revenue)::DOUBLE AS booked_usd,
    coalesce(sum(revenue) FILTER (is_copy), 0)::DOUBLE AS copy_usd,
    coalesce(sum(revenue) FILTER (is_surplus), 0)::DOUBLE AS surplus_usd,
    coalesce(sum(revenue) FILTER (NOT is_copy AND NOT is_surplus), 0)::DOUBLE AS net_usd
FROM judged
GROUP BY ALL
