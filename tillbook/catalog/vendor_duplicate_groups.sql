WITH RECURSIVE
tidy AS (
    SELECT
        vendor_id,
        nullif(trim(regexp_replace(
            translate(
                COLUMNS('name|street|zip|country'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            ' +', ' ', 'g'
        ), ' '), '')
    FROM vendors WHERE vendor_id IS NOT NULL
),
links AS (
    SELECT a.vendor_id AS one, b.vendor_id AS other FROM tidy a JOIN tidy b USING (vendor_name)
    UNION
    SELECT a.vendor_id, b.vendor_id
    FROM tidy a JOIN tidy b USING (vendor_add_street, vendor_add_zip, vendor_add_country)
),
reach AS (
    SELECT vendor_id, vendor_id AS reached FROM tidy
    UNION
    SELECT vendor_id, other FROM reach JOIN links ON reached = one
)
SELECT vendor_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY vendor_id
