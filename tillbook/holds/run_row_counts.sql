WITH enriched AS (SELECT * FROM paired JOIN products USING (product_id) WHERE is_valid)
SELECT 'dump' AS stage, count(*) AS row_count FROM landing
UNION ALL SELECT 'hold', count(*) FROM hold
UNION ALL SELECT 'combined', count(*) FROM paired
UNION ALL SELECT 'valid', count(*) FROM paired WHERE is_valid
UNION ALL SELECT 'rejected', count(*) FROM paired WHERE NOT is_valid
UNION ALL SELECT 'still_held', count(*) FROM unreleased
UNION ALL SELECT 'enriched', count(*) FROM enriched
UNION ALL SELECT 'final', count(*) FROM enriched JOIN rates ON sale_currency = currency_code
