SELECT * EXCLUDE (sold_at, revenue) FROM warehouse
