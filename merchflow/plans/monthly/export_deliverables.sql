SELECT 'total_revenue' AS indicator, sum(revenue)::DOUBLE AS value FROM merged
UNION ALL SELECT 'products_count', count(*) FROM merged
UNION ALL SELECT 'premium_wines_count', count(*) FROM scored WHERE is_premium
UNION ALL SELECT 'ordinary_wines_count', count(*) FROM scored WHERE NOT is_premium
