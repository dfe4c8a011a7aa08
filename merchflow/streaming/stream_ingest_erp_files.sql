SELECT DISTINCT ON (product_id) product_id, onsale_web, price, stock_quantity, stock_status, file_name,
       count(*) OVER (PARTITION BY product_id) AS accepted_lines
FROM accepted_lines
WHERE product_id IS NOT NULL
ORDER BY row_no
