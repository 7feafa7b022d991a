SELECT
    *,
    coalesce(sum(row_count) OVER earlier, 0)::BIGINT AS baseline_rows,
    coalesce(sum(missing_rows) OVER earlier, 0)::BIGINT AS baseline_missing,
    missing_rows::HUGEINT * baseline_rows > 2 * baseline_missing::HUGEINT * row_count AS alert
FROM (
    SELECT
        pull_date, 'quantity_sold' AS column_name,
        count(*) AS row_count, count(*) - count(quantity_sold) AS missing_rows
    FROM landing GROUP BY pull_date
    UNION ALL
    SELECT pull_date, 'vendor_id', count(*), count(*) - count(vendor_id)
    FROM landing GROUP BY pull_date
)
WINDOW earlier AS (
    PARTITION BY column_name ORDER BY pull_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
