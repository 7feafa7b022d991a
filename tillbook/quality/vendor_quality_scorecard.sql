SELECT
    vendor_id,
    count(*) AS row_count,
    count(*) FILTER (no_quantity) AS no_quantity_rows,
    count(*) FILTER (no_product) AS unknown_product_rows,
    count(*) FILTER (no_currency) AS unknown_currency_rows,
    count(*) FILTER (no_date) AS undated_rows,
    avg((no_quantity OR no_product OR no_currency OR no_date)::INTEGER) AS faulty_share,
    EXISTS (FROM vendors v WHERE v.vendor_id = faults.vendor_id) AS is_listed
FROM (
    SELECT
        vendor_id,
        quantity_sold IS NULL AS no_quantity,
        NOT EXISTS (FROM products p WHERE p.product_id = landing.product_id) AS no_product,
        NOT EXISTS (FROM rates WHERE currency_code = sale_currency) AS no_currency,
        sold_at IS NULL AS no_date
    FROM landing
) faults
GROUP BY vendor_id
