-- Every CSV record with its unquoted fields, and whether it is bad.
-- A layout lists each field's type, or for text its greatest length.
WITH layouts(target_table, layout) AS (VALUES
    ('categories_stg', '50 50'),
    ('customers_stg', '32 32 5 50 2'),
    ('sellers_stg', '32 5 50 2'),
    ('geolocation_stg', '5 degrees degrees 50 2'),
    ('products_stg', '32 50 int int int int int int int'),
    ('orders_stg', '32 32 20 time time time time time'),
    ('order_items_stg', '32 int 32 32 time money money'),
    ('payments_stg', '32 int 20 int money'),
    ('reviews_stg', '32 32 int text text time time')
), split AS (
    SELECT *, string_split(layout, ' ') AS kinds,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM csv_records
    LEFT JOIN layouts USING (target_table)
), misfits AS (
    SELECT record_id
    FROM (SELECT record_id, unnest(fields) AS field, unnest(kinds) AS kind FROM split)
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'text' THEN true
        WHEN 'int' THEN regexp_full_match(field, '[+-]?\d+')
            AND try_cast(field AS INT) IS NOT NULL
        WHEN 'money' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
            AND coalesce(abs(try_cast(field AS DECIMAL(38, 2))) < 100000000, false)
        WHEN 'degrees' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
            AND coalesce(abs(try_cast(field AS DECIMAL(38, 15))) < 1000, false)
        WHEN 'time' THEN field NOT LIKE '0000%' AND field IS NOT DISTINCT FROM
            strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
        ELSE length(field) <= try_cast(kind AS INT) END
)
SELECT file_name, target_table, record_no, fields,
       record_no <> 1 AND (
           layout IS NULL
           OR NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+')
           OR len(fields) <> len(kinds)
           OR record_id IN (FROM misfits)
       ) AS bad
FROM split
