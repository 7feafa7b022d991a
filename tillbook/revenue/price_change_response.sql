WITH
closing AS (
    SELECT product_id, updated_at::DATE AS change_day, arg_max(product_price, updated_at) AS price
    FROM price_versions
    GROUP BY ALL
),
changes AS (
    SELECT
        product_id, change_day,
        lag(price) OVER (PARTITION BY product_id ORDER BY change_day) AS old_price,
        price AS new_price
    FROM closing
    QUALIFY old_price <> new_price
),
versions AS (FROM complete UNION ALL BY NAME FROM warehouse),
sold AS (
    SELECT product_id, sold_at::DATE AS day, sum(quantity_sold::DOUBLE) AS units, count(*) AS sales
    FROM (
        SELECT DISTINCT sold_at, quantity_sold, product_id, vendor_id, sale_currency
        FROM versions WHERE sale_id IS NULL
        UNION ALL BY NAME
        SELECT sold_at, quantity_sold, product_id FROM versions WHERE sale_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sale_id
            ORDER BY pull_date DESC, sold_at DESC, quantity_sold DESC, product_id DESC
        ) = 1
    )
    WHERE quantity_sold > 0 AND isfinite(quantity_sold) AND product_id NOT NULL AND sold_at NOT NULL
    GROUP BY ALL
),
daily AS (SELECT day, sum(sales)::DOUBLE AS sales FROM sold GROUP BY day),
covered AS (
    SELECT day FROM daily WHERE sales >= 0.01 * (SELECT sum(sales * sales) / sum(sales) FROM daily)
),
sides AS (
    SELECT
        changes.*,
        coalesce(sum(units) FILTER (covered.day < change_day), 0) AS sold_before,
        coalesce(sum(units) FILTER (covered.day > change_day), 0) AS sold_after,
        count(*) FILTER (covered.day < change_day) AS days_before,
        count(*) FILTER (covered.day > change_day) AS days_after
    FROM changes
    LEFT JOIN covered ON covered.day BETWEEN change_day - 7 AND change_day + 7
    LEFT JOIN sold ON sold.product_id = changes.product_id AND sold.day = covered.day
    GROUP BY ALL
)
SELECT
    product_id, change_day, old_price, new_price,
    if(days_before > 0, sold_before, NULL) AS units_before,
    if(days_after > 0, sold_after, NULL) AS units_after,
    days_before, days_after
FROM sides
