SELECT source_name, row_no, if(is_keyless, 'missing_key', 'repeated_key') AS reason,
       if(is_keyless, NULL, kept) AS kept_row_no
FROM (
    SELECT 'raw_erp', r.row_no, product_id IS NULL, master.row_no FROM raw_erp r LEFT JOIN master USING (product_id)
    UNION ALL
    SELECT 'raw_liaison', r.row_no, product_id IS NULL, bridge.row_no
    FROM raw_liaison r LEFT JOIN bridge USING (product_id)
    UNION ALL
    SELECT 'raw_web', r.row_no, sku IS NULL, listing.row_no FROM web_rows r LEFT JOIN listing USING (sku)
) AS fates(source_name, row_no, is_keyless, kept)
WHERE row_no IS DISTINCT FROM kept
