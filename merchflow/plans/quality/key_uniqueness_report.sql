SELECT table_name, column_name, total_rows, total_rows - keyed AS null_keys, distinct_keys,
       keyed - distinct_keys AS repeated_rows, total_rows = distinct_keys AS is_unique
FROM (
    SELECT 'raw_erp', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM raw_erp
    UNION ALL SELECT 'raw_liaison', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
    FROM raw_liaison
    UNION ALL SELECT 'raw_liaison', 'id_web', count(*), count(id_web), count(DISTINCT id_web) FROM bridge_rows
    UNION ALL SELECT 'raw_web', 'sku', count(*), count(sku), count(DISTINCT sku) FROM web_rows
    UNION ALL SELECT 'products_merged', 'product_id', count(*), count(product_id), count(DISTINCT product_id)
    FROM merged
    UNION ALL SELECT 'products_merged', 'sku', count(*), count(sku), count(DISTINCT sku) FROM merged
) AS counts(table_name, column_name, total_rows, keyed, distinct_keys)
