SELECT table_name, source_rows, source_rows - keyed AS missing_key_rows,
       keyed - row_count AS repeated_key_rows, row_count
FROM (
    SELECT 'erp_clean', count(*), count(product_id), count(DISTINCT product_id) FROM raw_erp
    UNION ALL SELECT 'liaison_clean', count(*), count(product_id), count(DISTINCT product_id) FROM raw_liaison
    UNION ALL SELECT 'web_without_missing_sku', count(*), count(sku), count(sku) FROM web_rows
    UNION ALL SELECT 'web_clean', count(*), count(sku), count(DISTINCT sku) FROM web_rows
) AS counts(table_name, source_rows, keyed, row_count)
