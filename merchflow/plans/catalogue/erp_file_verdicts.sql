WITH line_counts AS (
    SELECT file_name, count(cells) AS data_lines, count(*) FILTER (len(cells) <> 5) AS bad_cell_count
    FROM erp_files LEFT JOIN data_lines USING (row_no, file_name)
    GROUP BY file_name
)
SELECT file_name, data_lines, bad_cell_count,
       count(*) FILTER (name = 'product_id') AS bad_product_id,
       count(*) FILTER (name = 'onsale_web') AS bad_onsale_web,
       count(*) FILTER (name = 'price') AS bad_price,
       count(*) FILTER (name = 'stock_quantity') AS bad_stock_quantity,
       bad_cell_count + count(name) = 0 AS is_loadable
FROM line_counts LEFT JOIN (FROM number_cells WHERE is_bad) USING (file_name)
GROUP BY file_name, data_lines, bad_cell_count
