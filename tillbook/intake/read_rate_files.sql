SELECT
    file_path, line_no,
    fields[1] AS currency,
    fields[2] AS currency_code,
    fields[3] AS exchange_rate,
    fields[4] AS currency_updated_date
FROM checked_lines WHERE folder = 'rates/' AND fault IS NULL
