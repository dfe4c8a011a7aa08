SELECT table_name, row_count, len(filled)::INT AS column_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells
FROM (
    SELECT 'raw_erp' AS table_name, row_no AS row_count, [*COLUMNS(*)] AS filled
    FROM (SELECT count(COLUMNS(*)) FROM erp_rows)
    UNION ALL
    SELECT 'raw_liaison', count(*), [count(row_no), count(product_id), count(nullif(id_web, ''))] FROM raw_liaison
    UNION ALL
    SELECT 'raw_web', row_no, [*COLUMNS(*)] || [(SELECT count(nullif(sku, '')) FROM raw_web)]
    FROM (SELECT count(COLUMNS(* EXCLUDE (sku))) FROM web_rows)
)
