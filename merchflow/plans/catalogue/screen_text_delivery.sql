WITH delivered AS (
    SELECT row_no, cells, trim(cells[1], ' ') AS id_text,
           id_text <> '' AND row_no = min(row_no) OVER (PARTITION BY trim(cells[1], ' ')) AS is_kept
    FROM data_lines WHERE len(cells) = 5
), all_cells AS (
    SELECT row_no, name, cell, is_bad FROM number_cells
    UNION ALL SELECT row_no, 'stock_status', nullif(trim(cells[5], ' '), ''), false FROM delivered
)
SELECT name AS column_name, count(row_no) AS row_count, count(row_no) - count(cell) AS missing_count,
       count(*) FILTER (is_bad) AS unreadable_count, count(*) FILTER (is_bad AND is_kept) AS blocking_count,
       min(row_no) FILTER (is_bad AND is_kept) AS first_blocking_row_no,
       arg_min(cell, row_no) FILTER (is_bad AND is_kept) AS first_blocking_text
FROM unnest(['product_id', 'onsale_web', 'price', 'stock_quantity', 'stock_status']) AS header(name)
LEFT JOIN (FROM all_cells JOIN delivered USING (row_no)) USING (name)
GROUP BY name
