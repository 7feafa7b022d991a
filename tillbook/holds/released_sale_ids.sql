SELECT *, complete_pairs < dump_rows * hold_rows AS back_on_hold
FROM (
    SELECT
        d.sale_id,
        (SELECT count(*) FROM landing WHERE sale_id = d.sale_id) AS dump_rows,
        (SELECT count(*) FROM hold WHERE sale_id = d.sale_id) AS hold_rows,
        count(*) FILTER (
            coalesce(d.quantity_sold, h.quantity_sold) IS NOT NULL
            AND coalesce(d.vendor_id, h.vendor_id) IS NOT NULL
        ) AS complete_pairs
    FROM landing d JOIN hold h ON d.sale_id = h.sale_id
    GROUP BY d.sale_id
)
