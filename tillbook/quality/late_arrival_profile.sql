SELECT
    pull_date,
    count(*) AS row_count,
    count(*) - count(days_late) AS undated_rows,
    count(*) FILTER (days_late < 0) AS future_rows,
    count(*) FILTER (days_late > 1) AS late_rows,
    list(days_late ORDER BY days_late)[(50 * count(days_late) + 99) // 100] AS median_lag,
    list(days_late ORDER BY days_late)[(99 * count(days_late) + 99) // 100] AS p99_lag,
    max(days_late) AS max_lag
FROM (SELECT pull_date, (pull_date - sold_at::DATE)::INTEGER AS days_late FROM landing)
GROUP BY pull_date
