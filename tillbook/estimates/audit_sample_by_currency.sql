SELECT
    sale_currency, sale_id,
    sha256('audit:' || sale_id) AS ticket,
    (row_number() OVER (PARTITION BY sale_currency ORDER BY ticket))::INTEGER AS draw_no,
    count(*) OVER (PARTITION BY sale_currency) AS population,
    population / least(population, 100) AS weight
FROM (SELECT DISTINCT sale_currency, sale_id FROM warehouse)
WHERE sale_currency IS NOT NULL AND sale_id IS NOT NULL
QUALIFY draw_no <= 100
