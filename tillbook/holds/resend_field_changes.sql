SELECT
    h.sale_id,
    bool_or((h.product_id <> d.product_id) IS TRUE) AS product_changed,
    bool_or((h.quantity_sold <> d.quantity_sold) IS TRUE) AS quantity_changed,
    bool_or((h.vendor_id <> d.vendor_id) IS TRUE) AS vendor_changed,
    bool_or((h.sold_at <> d.sold_at) IS TRUE) AS date_changed,
    bool_or((h.sale_currency <> d.sale_currency) IS TRUE) AS currency_changed
FROM hold h JOIN landing d ON h.sale_id = d.sale_id
GROUP BY h.sale_id
HAVING product_changed OR quantity_changed OR vendor_changed OR date_changed OR currency_changed
