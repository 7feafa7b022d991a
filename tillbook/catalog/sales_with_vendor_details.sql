SELECT
    sale_id, product_id, w.vendor_id, sold_at AS sale_date, sale_amount_usd,
    vendor_name, vendor_add_street, vendor_add_city, vendor_add_state, vendor_add_country,
    vendor_add_zip, v.vendor_id IS NOT NULL AS is_listed
FROM warehouse w
LEFT JOIN (
    FROM vendors
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id
        ORDER BY updated_at DESC, vendor_name DESC, vendor_add_street DESC, vendor_add_city DESC,
            vendor_add_state DESC, vendor_add_country DESC, vendor_add_zip DESC
    ) = 1
) v ON w.vendor_id = v.vendor_id
