SELECT
    file_path, line_no,
    fields[1] AS product_id,
    fields[2] AS product_name,
    try_cast(fields[3] AS INTEGER) AS product_price,
    fields[4] AS product_price_currency,
    fields[5] AS product_updated_date
FROM checked_lines WHERE folder = 'products/' AND fault IS NULL
