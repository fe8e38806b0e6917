SELECT coalesce(table_name, 'TOTAL') AS table_name,
    sum(rows_extracted)::BIGINT AS rows_extracted,
    sum(rows_extracted - rows_loaded)::BIGINT AS rows_rejected,
    sum(rows_loaded)::BIGINT AS rows_loaded
FROM load_counts
GROUP BY ROLLUP (load_counts.table_name)
