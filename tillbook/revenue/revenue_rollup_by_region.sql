WITH places AS (
    SELECT
        vendor_id,
        vendor_add_country AS country, vendor_add_state AS state, vendor_add_city AS city
    FROM vendors
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id ORDER BY updated_at DESC, country DESC, state DESC, city DESC
    ) = 1
)
SELECT
    (3 - grouping(country) - grouping(state) - grouping(city))::INTEGER AS depth,
    country, state, city,
    count(*) AS row_count,
    count(DISTINCT vendor_id) AS vendors,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_usd
FROM warehouse LEFT JOIN places USING (vendor_id)
GROUP BY ROLLUP (country, state, city)
