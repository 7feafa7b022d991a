WITH
listed AS (SELECT DISTINCT product_id AS id FROM products),
typed AS (
    SELECT product_id, count(*) AS sale_rows
    FROM landing ANTI JOIN products USING (product_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
-- DuckDB's edit distance counts bytes, of which a character has up to four.
near AS MATERIALIZED (
    SELECT product_id, id, greatest(length(product_id), length(id)) AS size
    FROM typed, listed
    WHERE if(abs(length(product_id) - length(id)) <= 1, levenshtein(product_id, id) <= 4, false)
),
-- One edit apart: a common start and a common end cover all but one character of the longer id.
neighbours AS (
    SELECT DISTINCT product_id, id
    FROM near, unnest(range(size)) k(kept)
    WHERE left(product_id, kept) = left(id, kept)
        AND right(product_id, size - kept - 1) = right(id, size - kept - 1)
)
SELECT product_id, sale_rows, count(id) AS candidates, min(id) AS suggested_id
FROM typed LEFT JOIN neighbours USING (product_id)
GROUP BY ALL
