SELECT product_id,
       CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.onsale_web AS old_onsale_web, n.onsale_web AS new_onsale_web, o.price AS old_price, n.price AS new_price,
       o.stock_quantity AS old_stock_quantity, n.stock_quantity AS new_stock_quantity,
       o.stock_status AS old_stock_status, n.stock_status AS new_stock_status
FROM (FROM monthly_master WHERE extract_date = (SELECT max(extract_date) FROM erp_archive)) o
FULL JOIN master n USING (product_id)
WHERE change_type <> 'changed'
   OR o.onsale_web IS DISTINCT FROM n.onsale_web OR o.price IS DISTINCT FROM n.price
   OR o.stock_quantity IS DISTINCT FROM n.stock_quantity OR o.stock_status IS DISTINCT FROM n.stock_status
