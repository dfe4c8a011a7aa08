SELECT check_name, expected::DOUBLE AS expected, actual::DOUBLE AS actual, coalesce(actual = expected, false) AS passed
FROM (
    SELECT 'raw_erp', 825, count(*) FROM raw_erp
    UNION ALL SELECT 'raw_web', 1513, count(*) FROM raw_web
    UNION ALL SELECT 'raw_liaison', 825, count(*) FROM raw_liaison
    UNION ALL SELECT 'erp_clean', 825, count(*) FROM master
    UNION ALL SELECT 'liaison_clean', 825, count(*) FROM bridge
    UNION ALL SELECT 'web_without_missing_sku', 1428, count(sku) FROM web_rows
    UNION ALL SELECT 'web_clean', 714, count(*) FROM listing
    UNION ALL SELECT 'products_merged', 714, count(*) FROM merged
    UNION ALL SELECT 'duplicate_skus', 0, count(*) - count(DISTINCT sku) FROM merged
    UNION ALL SELECT 'total_revenue', 70568.60, sum(revenue) FROM merged
    UNION ALL SELECT 'premium_wines', 30, count(*) FROM scored WHERE is_premium
    UNION ALL SELECT 'ordinary_wines', 684, count(*) FROM scored WHERE NOT is_premium
) AS figures(check_name, expected, actual)
