SELECT 'raw_erp' AS table_name, 1 AS attempt, count(*) AS row_count FROM raw_erp
UNION ALL SELECT 'raw_liaison', 1, count(*) FROM raw_liaison
UNION ALL SELECT 'raw_web', 1, count(*) FROM raw_web
UNION ALL SELECT 'erp_clean', 1, count(*) FROM master
UNION ALL SELECT 'liaison_clean', 1, count(*) FROM bridge
UNION ALL SELECT 'web_without_missing_sku', 1, count(sku) FROM web_rows
UNION ALL SELECT 'web_clean', 1, count(*) FROM listing
UNION ALL SELECT 'products_merged', 2, count(*) FROM merged
UNION ALL SELECT 'revenue_by_product', 2, count(*) FROM merged
UNION ALL SELECT 'total_revenue', 2, 1
UNION ALL SELECT 'premium_wines', 2, count(*) FROM scored WHERE is_premium
UNION ALL SELECT 'ordinary_wines', 2, count(*) FROM scored WHERE NOT is_premium
