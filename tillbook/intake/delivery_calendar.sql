WITH calendar AS (
    SELECT unnest(generate_series(min(pull_date), max(pull_date), INTERVAL 1 DAY))::DATE AS day
    FROM days
)
SELECT *, strftime(previous_pull_date, '_%d%m%Y') AS previous_suffix
FROM (
    SELECT
        day AS pull_date,
        strftime(day, '_%d%m%Y') AS suffix,
        (SELECT count(*) FROM sales_landing l WHERE l.pull_date = day) AS row_count,
        (SELECT max(d.pull_date) FROM days d WHERE d.pull_date < day) AS previous_pull_date
    FROM calendar
)
