SELECT *, count(*) AS copies FROM warehouse_sales GROUP BY ALL
