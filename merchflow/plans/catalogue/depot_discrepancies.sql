WITH rejected AS (
    SELECT row_no, file_name, reject_reason, trim(cells[1], ' ') AS id_text,
           try_cast(split_part(id_text, '.', 1) AS BIGINT) AS product_id
    FROM judged_lines JOIN data_lines USING (row_no, file_name)
    WHERE reject_reason IS NOT NULL AND regexp_full_match(id_text, '-?[0-9]+(\.0+)?')
), depots AS (
    SELECT DISTINCT ON (product_id) * FROM (FROM accepted_lines UNION ALL BY NAME FROM rejected)
    WHERE product_id IS NOT NULL ORDER BY reject_reason IS NOT NULL, row_no
)
SELECT product_id,
       CASE WHEN d.row_no IS NULL THEN 'only_in_erp'
            WHEN reject_reason IS NOT NULL THEN 'unreadable_line'
            WHEN e.row_no IS NULL THEN 'only_in_depots'
            WHEN e.price IS DISTINCT FROM d.price THEN 'price_differs'
            WHEN e.stock_quantity IS DISTINCT FROM d.stock_quantity THEN 'stock_differs'
            WHEN e.onsale_web IS DISTINCT FROM d.onsale_web THEN 'onsale_differs'
            WHEN nullif(trim(e.stock_status, ' '), '') IS DISTINCT FROM d.stock_status THEN 'status_differs'
       END AS finding,
       e.price AS erp_price, d.price AS depot_price, e.stock_quantity AS erp_stock, d.stock_quantity AS depot_stock,
       e.onsale_web AS erp_onsale, d.onsale_web AS depot_onsale,
       nullif(trim(e.stock_status, ' '), '') AS erp_status, d.stock_status AS depot_status, file_name, reject_reason
FROM master e FULL JOIN depots d USING (product_id)
WHERE finding IS NOT NULL
