WITH
active AS (
    SELECT DISTINCT vendor_id, sold_at::DATE AS day
    FROM warehouse WHERE vendor_id IS NOT NULL AND sold_at IS NOT NULL
),
spells AS (
    SELECT
        vendor_id,
        day + 1 AS first_day,
        max(day) OVER () AS horizon,
        coalesce(lead(day) OVER (PARTITION BY vendor_id ORDER BY day) - 1, horizon) AS last_day
    FROM active
)
SELECT
    vendor_id, first_day, last_day,
    (last_day - first_day + 1)::INTEGER AS silent_days, last_day = horizon AS is_open
FROM spells WHERE silent_days >= 14
