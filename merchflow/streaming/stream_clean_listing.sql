SELECT sku, row_no, post_type, post_title, total_sales, post_modified, rows_seen
FROM listing JOIN (SELECT sku, count(*) AS rows_seen FROM web_rows GROUP BY sku) USING (sku)
