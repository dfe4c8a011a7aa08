SELECT output_name, true AS is_present, records AS rows_written, records AS rows_read
FROM (
    SELECT 'summary', 4
    UNION ALL SELECT 'revenue_by_product', count(*) FROM merged
    UNION ALL SELECT 'premium_wines', count(*) FROM scored WHERE is_premium
    UNION ALL SELECT 'ordinary_wines', count(*) FROM scored WHERE NOT is_premium
) AS outputs(output_name, records)
