WITH erp_cells AS (
    SELECT 'raw_erp' AS source_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no))) FROM erp_rows
), bridge_cells AS (
    SELECT 'raw_liaison' AS source_name, count(*) AS row_count,
           count(product_id) AS product_id, count(nullif(id_web, '')) AS id_web
    FROM raw_liaison
), web_cells AS (
    SELECT 'raw_web' AS source_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_no, sku))),
           (SELECT count(nullif(sku, '')) FROM raw_web) AS sku
    FROM web_rows
), counts AS (
    FROM erp_cells UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (source_name, row_count))))
    UNION ALL
    FROM bridge_cells UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (source_name, row_count))))
    UNION ALL
    FROM web_cells UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (source_name, row_count))))
)
SELECT source_name, counts.column_name, (ordinal_position - 1)::INT AS column_position, row_count,
       row_count - filled AS missing_count
FROM counts JOIN information_schema.columns c ON c.table_name = source_name AND c.column_name = counts.column_name
