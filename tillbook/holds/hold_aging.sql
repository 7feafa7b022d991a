SELECT
    reason_invalid,
    floor(((SELECT min(pull_date) FROM landing) - sold_at::DATE) / 7)::INTEGER AS age_weeks,
    count(*) AS held_rows,
    count(DISTINCT sale_id) AS sale_ids,
    count(*) FILTER (sale_id IN (SELECT sale_id FROM landing)) AS resent_rows,
    count(*) FILTER (sale_id IS NULL) AS rows_without_id
FROM hold
GROUP BY 1, 2
