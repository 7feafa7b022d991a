WITH opening AS (
    SELECT
        d.pull_date,
        count(*) AS opening_rows,
        count(sent.sale_id) AS released_rows,
        count(*) FILTER (h.sale_id IS NULL) AS unidentified_rows
    FROM days d
    JOIN hold_after h ON h.day_no = d.day_no - 1 AND is_row
    LEFT JOIN (SELECT DISTINCT sale_id, pull_date FROM landing) sent
        ON sent.sale_id = h.sale_id AND sent.pull_date = d.pull_date
    GROUP BY d.pull_date
)
SELECT
    d.pull_date,
    coalesce(o.opening_rows, 0) AS opening_rows,
    coalesce(o.released_rows, 0) AS released_rows,
    if(o.released_rows > 0, o.unidentified_rows, 0) AS lost_rows,
    (SELECT count(*) FROM valid_by_day v WHERE v.pull_date = d.pull_date) AS valid_rows,
    (SELECT count(*) FROM hold_after h WHERE h.day_no = d.day_no AND is_row) AS closing_rows
FROM days d LEFT JOIN opening o ON o.pull_date = d.pull_date
