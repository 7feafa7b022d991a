SELECT
    sold_at::DATE AS sale_day, sale_currency,
    count(*) AS row_count,
    count(*) FILTER (quantity_sold < 0) AS return_rows,
    count(*) - count(sale_amount_usd) AS unconverted_rows,
    coalesce(sum(sale_amount), 0) AS local_amount,
    sum(revenue)::DOUBLE AS revenue_usd
FROM warehouse
GROUP BY ALL
