-- Relations that the SQL definitions of the jobs share, in DuckDB's dialect.
WITH RECURSIVE

-- The input tables with null for every missing value, and their dates and numbers read.
landing AS (
    SELECT *, instant_of(sale_date) AS sold_at FROM without_missing(sales_landing)
),
hold AS (
    SELECT *, instant_of(sale_date) AS sold_at FROM without_missing(sales_hold)
),
warehouse AS (
    SELECT
        *,
        instant_of(sale_date) AS sold_at,
        coalesce(cents_of(sale_amount_usd), 0) AS revenue
    FROM without_missing(warehouse_sales)
),
products AS (
    SELECT *, instant_of(product_updated_date) AS updated_at, false AS is_update
    FROM without_missing(product_list)
),
updates AS (
    SELECT *, instant_of(product_updated_date) AS updated_at, true AS is_update
    FROM without_missing(product_updates)
),
vendors AS (
    SELECT *, instant_of(vendor_updated_date) AS updated_at FROM without_missing(vendor_dump)
),
rates AS (
    SELECT *, instant_of(currency_updated_date) AS rate_date, rate_of(exchange_rate) AS rate
    FROM without_missing(usd_rates)
),
rate_history AS (
    SELECT *, instant_of(currency_updated_date) AS rate_date, rate_of(exchange_rate) AS rate
    FROM without_missing(usd_rate_history)
),

complete AS (
    SELECT * FROM landing WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
),
current_rates AS (
    SELECT currency_code, rate FROM rates WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY rate_date DESC, rate DESC) = 1
),
price_versions AS (
    SELECT product_id, product_price, updated_at
    FROM (FROM products UNION ALL FROM updates)
    WHERE product_id IS NOT NULL AND product_price IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, updated_at ORDER BY is_update DESC, product_price DESC
    ) = 1
),
load_versions AS (
    FROM (
        SELECT
            sale_id, pull_date, product_id, vendor_id, sale_currency,
            instant_of(sale_date) AS sale_date,
            if(isfinite(quantity_sold), quantity_sold, NULL) AS quantity_sold,
            if(isfinite(sale_amount_usd), sale_amount_usd, NULL) AS sale_amount_usd
        FROM without_missing(warehouse_loads) WHERE sale_id IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY sale_id, pull_date
        ORDER BY sale_date DESC, sale_amount_usd DESC, quantity_sold DESC, vendor_id DESC,
            product_id DESC, sale_currency DESC
    ) = 1
),

-- All landed rows as one dump, each paired with every held row of its sale.
paired AS (
    SELECT *, quantity_sold IS NOT NULL AND vendor_id IS NOT NULL AS is_valid
    FROM (
        SELECT
            d.* REPLACE (
                coalesce(d.quantity_sold, h.quantity_sold) AS quantity_sold,
                coalesce(d.vendor_id, h.vendor_id) AS vendor_id
            ),
            d.quantity_sold IS NULL AND h.quantity_sold IS NOT NULL AS quantity_filled,
            d.vendor_id IS NULL AND h.vendor_id IS NOT NULL AS vendor_filled
        FROM landing d LEFT JOIN hold h ON d.sale_id = h.sale_id
    )
),
unreleased AS (
    SELECT * FROM hold WHERE sale_id NOT IN (SELECT sale_id FROM landing JOIN hold USING (sale_id))
),

-- The dumps run one after another. `hold_after` has the hold after each day, day 0 being the
-- opening hold, and one blank row per day that keeps the recursion going when the hold is empty.
days AS (
    SELECT pull_date, row_number() OVER (ORDER BY pull_date) AS day_no
    FROM (SELECT DISTINCT pull_date FROM sales_landing)
),
hold_after AS (
    FROM (
        SELECT
            0::BIGINT AS day_no, true AS is_row, sale_id, product_id, quantity_sold, vendor_id,
            sold_at, sale_amount, sale_currency, reason_invalid
        FROM hold
        UNION ALL BY NAME
        SELECT 0 AS day_no, false AS is_row
    )
    UNION ALL
    FROM (
        WITH
        today AS (SELECT * FROM days WHERE day_no - 1 = (SELECT max(day_no) FROM hold_after)),
        dump AS (SELECT * FROM landing JOIN today USING (pull_date))
        SELECT
            d.day_no, true, d.sale_id, d.product_id,
            coalesce(d.quantity_sold, h.quantity_sold) AS quantity,
            coalesce(d.vendor_id, h.vendor_id) AS vendor,
            d.sold_at, d.sale_amount, d.sale_currency,
            if(quantity IS NULL, 'Quantity Sold Missing', 'Vendor ID Missing')
        FROM dump d LEFT JOIN hold_after h ON d.sale_id = h.sale_id
        WHERE quantity IS NULL OR vendor IS NULL
        UNION
        SELECT * REPLACE (day_no + 1 AS day_no)
        FROM hold_after
        WHERE EXISTS (FROM today) AND (
            NOT is_row OR sale_id NOT IN (SELECT sale_id FROM dump JOIN hold_after USING (sale_id))
        )
    )
),
valid_by_day AS (
    FROM (
        SELECT
            d.* REPLACE (
                coalesce(d.quantity_sold, h.quantity_sold) AS quantity_sold,
                coalesce(d.vendor_id, h.vendor_id) AS vendor_id
            ),
            d.quantity_sold IS NULL OR d.vendor_id IS NULL AS was_repaired
        FROM landing d
        JOIN days USING (pull_date)
        LEFT JOIN hold_after h ON d.sale_id = h.sale_id AND h.day_no = days.day_no - 1
    )
    WHERE quantity_sold IS NOT NULL AND vendor_id IS NOT NULL
),

-- The data lines of the delivered files, with their `fields` and their `fault`, if any.
checked_lines AS (
    WITH
    formats(folder, mark, width, has_header) AS (
        VALUES
            ('landing/', '|', 7, true),
            ('invalid/', ',', 8, true),
            ('products/', '|', 5, true),
            ('vendors/', '|', 8, false),
            ('rates/', '|', 4, true)
    ),
    lines AS (
        FROM file_lines WHERE NOT starts_with(file_path, 'rates/')
        UNION ALL
        FROM rate_file_lines WHERE starts_with(file_path, 'rates/')
    ),
    cut AS (
        SELECT
            *,
            regexp_extract_all(
                line_text || mark, format('("(?:[^"]|"")*"|[^"{0}][^{0}]*|)[{0}]', mark), 1
            ) AS pieces,
            [if(p[1] = '"', replace(p[2:-2], '""', '"'), p) FOR p IN pieces] AS texts,
            [if(t IN ('', 'NaN', 'nan'), NULL, t) FOR t IN texts] AS fields
        FROM lines JOIN formats ON starts_with(file_path, folder)
        WHERE line_text <> '' AND NOT (has_header AND line_no = 1)
    )
    SELECT
        file_path, line_no, line_text, folder, fields,
        try_strptime(regexp_extract(file_path, '(\d{8})/[^/]*$', 1), '%d%m%Y')::DATE AS pull_date,
        CASE
            WHEN array_to_string([p || mark FOR p IN pieces], '') <> line_text || mark
                THEN 'broken_quoting'
            WHEN len(fields) > width THEN 'surplus_fields'
            WHEN folder IN ('landing/', 'invalid/')
                AND NOT (is_decimal(fields[3]) AND is_decimal(fields[6])) THEN 'bad_number'
            WHEN folder = 'products/' AND fields[3] IS NOT NULL
                AND try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS INTEGER) IS NULL
                THEN 'bad_number'
        END AS fault
    FROM cut
)
