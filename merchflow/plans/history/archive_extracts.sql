SELECT source_name, coalesce(extract_date, DATE '2026-07-15') AS extract_date, count(*) AS row_count
FROM (
    SELECT source_name, extract_date FROM archived_keys WHERE extract_date <> DATE '2026-07-15'
    UNION ALL SELECT 'erp_archive', NULL FROM raw_erp
    UNION ALL SELECT 'liaison_archive', NULL FROM raw_liaison
    UNION ALL SELECT 'web_archive', NULL FROM raw_web
)
GROUP BY ALL
