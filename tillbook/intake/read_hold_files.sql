SELECT
    file_path, line_no,
    fields[1] AS sale_id,
    fields[2] AS product_id,
    try_cast(fields[3] AS FLOAT) AS quantity_sold,
    fields[4] AS vendor_id,
    instant_of(fields[5]) AS sale_date,
    try_cast(fields[6] AS DOUBLE) AS sale_amount,
    fields[7] AS sale_currency,
    fields[8] AS reason_invalid,
    pull_date
FROM checked_lines WHERE folder = 'invalid/' AND fault IS NULL
