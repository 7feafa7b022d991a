WITH
steps AS (
    SELECT
        sale_id, pull_date,
        struct_pack(
            product_id, vendor_id, sale_date, sale_currency, quantity_sold, sale_amount_usd
        ) AS own,
        lag(own) OVER (PARTITION BY sale_id ORDER BY pull_date) AS earlier
    FROM load_versions
    QUALIFY own IS DISTINCT FROM earlier
)
SELECT sale_id, pull_date, if(earlier IS NULL, 'booking', 'rebooking') AS entry, own.* FROM steps
UNION ALL
SELECT
    sale_id, pull_date, 'reversal', earlier.product_id, earlier.vendor_id, earlier.sale_date,
    earlier.sale_currency, 0 - earlier.quantity_sold, 0 - earlier.sale_amount_usd
FROM steps WHERE earlier IS NOT NULL
