WITH
garbled AS (
    SELECT
        pull_date, sale_date, count(*) AS row_count,
        regexp_extract(
            sale_date, '^ *(\d{1,4})[-/.](\d{1,2})[-/.](\d{1,4})(?:[ T]|$)', ['a', 'b', 'c']
        ) AS n
    FROM landing WHERE sale_date IS NOT NULL AND sold_at IS NULL
    GROUP BY ALL
),
readings AS (
    SELECT
        *,
        if(
            regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text >= '0001',
            try_cast(text AS DATE),
            NULL
        ) AS day
    FROM garbled, unnest([
        concat_ws('-', n.a, n.b, n.c), concat_ws('-', n.c, n.b, n.a), concat_ws('-', n.c, n.a, n.b)
    ]) t(text)
)
SELECT
    pull_date, sale_date, row_count,
    (count(DISTINCT day) FILTER (day <= pull_date))::INTEGER AS readings,
    max(day) FILTER (day <= pull_date) AS recovered_day
FROM readings
GROUP BY ALL
