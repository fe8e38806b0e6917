-- Each table is padded with one row that does not count, so that an empty table keeps its columns.
WITH padding AS (SELECT false AS counts),
cells AS (
    SELECT 'customers' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM customers UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM products UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'categories' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM categories UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'suppliers' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM suppliers UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'employees' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM employees UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'shippers' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM shippers UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'order_headers' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM order_headers UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
    UNION ALL
    SELECT 'order_details' AS table_name, * FROM (UNPIVOT (
        SELECT counts, [typeof(COLUMNS('^[A-Z]')), COLUMNS('^[A-Z]')::VARCHAR]
        FROM (SELECT true AS counts, * FROM order_details UNION ALL BY NAME FROM padding)
    ) ON COLUMNS('^[A-Z]'))
)
SELECT table_name, name AS column_name, count(*) FILTER (counts) AS row_count,
    count(*) FILTER (counts AND text IS NULL) AS null_count, count(DISTINCT text) AS distinct_count,
    if(is_text, count(*) FILTER (text = ''), NULL) AS empty_count,
    if(is_text, max(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g'))), NULL)::INT
        AS max_width
FROM (
    SELECT *, value[1] = 'VARCHAR' AS is_text,
        CASE value WHEN ['DOUBLE', 'nan'] THEN NULL WHEN ['DOUBLE', '-0.0'] THEN '0.0'
            ELSE value[2]
        END AS text
    FROM cells
)
GROUP BY table_name, name, is_text
