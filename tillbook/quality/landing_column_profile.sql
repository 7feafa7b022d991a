WITH counts AS (
    SELECT pull_date, column_name, cell, cell IN ('', 'NaN', 'nan') AS is_spelled, count(*) AS n
    FROM (
        SELECT * REPLACE (
            if(isnan(quantity_sold), 'NaN', if(quantity_sold = 0, '0', quantity_sold::VARCHAR))
                AS quantity_sold,
            if(isnan(sale_amount), 'NaN', if(sale_amount = 0, '0', sale_amount::VARCHAR))
                AS sale_amount
        )
        FROM sales_landing
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (pull_date))))
    GROUP BY ALL
)
SELECT
    pull_date, column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(cell IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(is_spelled, n, 0))::BIGINT AS spelled_rows,
    count(*) FILTER (NOT is_spelled) AS distinct_values,
    max(if(NOT is_spelled, n, 0)) AS top_value_rows
FROM counts
GROUP BY ALL
