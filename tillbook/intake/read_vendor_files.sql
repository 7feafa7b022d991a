SELECT
    file_path, line_no,
    fields[1] AS vendor_id,
    fields[2] AS vendor_name,
    fields[3] AS vendor_add_street,
    fields[4] AS vendor_add_city,
    fields[5] AS vendor_add_state,
    fields[6] AS vendor_add_country,
    fields[7] AS vendor_add_zip,
    fields[8] AS vendor_updated_date
FROM checked_lines WHERE folder = 'vendors/' AND fault IS NULL
