SELECT 'revenue_by_product' AS table_name, true AS is_present, count(*) AS row_count FROM merged
UNION ALL VALUES ('total_revenue', true, 1), ('premium_wines', false, NULL), ('ordinary_wines', false, NULL)
